"""The corpus pipeline from documents to token ids."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from heldout.llm.queries import table
from heldout.llm.source_mix import lanes_of


def test_stages_keep_columns_and_their_decisions(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).persist()
        rows.append(docs.count())
        assert docs.columns == (columns if name != "token ids" else ["doc_id", "piece_ids", "restored", "slot", "place"])
    read, known, distinct, different, ordered, coded = rows
    assert read >= known > distinct >= different == ordered == coded > 0
    assert docs.filter("NOT restored").count() == 0


def test_token_ids_can_be_put_in_mixed_order(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["one", "two", "six"], k=10_000)), "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    parts = {source: n for source, _, n in lanes_of(docs.select("source", F.length("text").alias("size")), None)}
    coded = dict(corpus_pipeline.STAGES)["token ids"](spark, docs.repartition(7), "")
    order = [r.doc_id for r in coded.select("slot", "place", "doc_id").orderBy("slot", "place", "doc_id").collect()]
    assert sorted(order) == list(range(400))
    for n in range(20, 200, 20):  # a block of a source is two documents
        assert abs(sum(i % 4 > 0 for i in order[:n]) - n * parts["big"] / sum(parts.values())) <= 4


def test_run_on_documents_without_rows(spark, small_dir, scratch):
    table(spark, small_dir, "documents").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
