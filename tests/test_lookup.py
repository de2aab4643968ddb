from collections import Counter

import pytest
from pyspark.sql import functions as F

from heldout.operators import lookup
from heldout.operators.lookup import SHARE_REQUESTS, answer_from_model, lookup_stored

KS = [None, 0, 3, 100, -1]


@pytest.fixture()
def tables(spark):
    """A prefix that all but a few ask for, and its 40 continuations; the setting lets small results keep their tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    model = spark.createDataFrame([("a", "b", f"w{i:02}", 1.0 / (i + 1)) for i in range(40)], "w1 string, w2 string, w3 string, p double")
    asked = [(i, "a", "b", KS[i % 5]) for i in range(20 * SHARE_REQUESTS)]
    odd = [(-1, "a", None, 5), (-2, "A", "b", None), (0, "a", "b", None)]
    yield model, spark.createDataFrame(asked + odd, "request_id long, w1 string, w2 string, k int"), asked
    spark.conf.set(name, before)


def _check(answers, asked):
    rows = answers.withColumn("task", F.spark_partition_id()).collect()
    want = sorted((i, f"w{n:02}", n + 1) for i, _, _, k in asked for n in range(40 if k is None else max(0, min(k, 40))))
    assert sorted((r["request_id"], r["w3"], r["rank"]) for r in rows) == want
    assert len({r["task"] for r in rows}) > 2


def test_a_prefix_that_many_ask_for_is_looked_up_by_many_tasks(tables):
    model, requests, asked = tables
    _check(lookup_stored(model, requests), asked)


def test_many_tasks_answer_from_a_model_of_several_corpora(tables):
    model, requests, asked = tables
    answers = answer_from_model(model.withColumn("corpus", F.explode(F.array(F.lit("en"), F.lit("he")))), requests)
    for corpus in ("en", "he"):
        _check(answers.where(F.col("corpus") == corpus), asked)


def test_the_number_of_tasks_follows_from_the_answers(spark, monkeypatch):
    """Small tables with many answers; a long prefix is cut at ranks, and each answer is given once."""
    monkeypatch.setattr(lookup, "SHARE_RANKS", 16)
    monkeypatch.setattr(lookup, "TASK_ANSWERS", 1000)
    model = spark.range(100).select(F.lit("a").alias("w1"), F.lit("b").alias("w2"), F.format_string("w%03d", "id").alias("w3"),
                                    (1 / (F.col("id") + 1)).alias("p"))
    requests = spark.range(600).select(F.col("id").alias("request_id"), F.lit("a").alias("w1"), F.lit("b").alias("w2"),
                                       F.when(F.col("id") % 2 == 0, 33).alias("k"))
    rows = answer_from_model(model, requests, ()).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["request_id"], r["rank"], r["w3"]) for r in rows) == [
        (i, n + 1, f"w{n:03}") for i in range(600) for n in range(100 if i % 2 else 33)]
    tasks = Counter(r["task"] for r in rows)
    assert len(tasks) > 8 and max(tasks.values()) < len(rows) / 4
