"""Plan shapes that matter at scale."""

import os

from pyspark.sql import functions as F

from heldout.operators.estimation import estimate
from heldout.operators.ordering import model_order, rank_continuations, sort_globally
from heldout.operators.records import text_to_ngrams
from heldout.operators.sizing import spread_before_growth
from heldout.plans import queries
from heldout.plans.model import count_trigrams, split_records


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_probabilities_join_is_broadcast(spark, small_dir, scratch):
    lines = queries.table(spark, small_dir, "ngram_lines")
    stops = queries.table(spark, small_dir, "stop_words")
    path = os.path.join(scratch, "counts")
    count_trigrams(split_records(lines, stops)).write.parquet(path)
    counts = spark.read.parquet(path)
    plan = plan_text(estimate(counts))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    counts_plan = spark.read.parquet(f"{small_dir}/saved_counts.parquet").select("w1", "r0")
    text = counts_plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<w1:string,r0:bigint>" in text


def test_hot_prefix_ranking_has_no_window_by_prefix(spark):
    rows = [("a", "b", f"c{i}", float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    assert "rangepartitioning" in plan_text(sort_globally(df, model_order()))
    plan = plan_text(rank_continuations(df, window_group_rows=0))
    assert "hashpartitioning(w1" not in plan


def test_hot_group_takes_the_range_sort(spark):
    rows = [("hot", "p", f"w{i:04d}", (i % 7) / 10) for i in range(3000)]
    rows += [(f"a{i % 500}", "q", f"v{i:04d}", 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    hot = plan_text(rank_continuations(df, window_group_rows=100))
    calm = plan_text(rank_continuations(df, window_group_rows=10**6))
    assert "_lr_rank" in hot and "row_number" not in hot
    assert "row_number" in calm


def test_document_trigrams_are_grouped_by_one_string(spark):
    docs = spark.createDataFrame([(1, "a b c a b c"), (21, "a b c"), (2, "a b c"), (None, "a b c"), (3, "a b")], "doc_id long, text string")
    counts = text_to_ngrams(docs)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_joined" in plan and "hashpartitioning(w1" not in plan
    got = {(r.w1, r.w2, r.w3, r.year): r.occurrences for r in counts.collect()}
    assert got == {("a", "b", "c", "2001"): 3, ("b", "c", "a", "2001"): 1, ("c", "a", "b", "2001"): 1,
                   ("a", "b", "c", "2002"): 1, ("a", "b", "c", None): 1}


def test_texts_are_dealt_out_before_they_grow(spark, scratch):
    rows = spark.range(40).select("id", F.expr("array_join(transform(sequence(1, 30000), i -> uuid()), ' ')").alias("text"))
    rows.coalesce(1).write.parquet(f"{scratch}/texts")
    assert spread_before_growth(spark.read.parquet(f"{scratch}/texts"), 1).rdd.getNumPartitions() > 2
