"""Batch jobs: written outputs and reruns."""

import os

from pyspark.sql import functions as F

from heldout.plans import jobs, queries


def test_merge_rerun_with_ledger_changes_nothing(spark, small_dir, scratch):
    saved = queries.saved_half_counts(spark, small_dir)
    lines = queries.table(spark, small_dir, "ngram_lines")
    stops = queries.table(spark, small_dir, "stop_words")
    first = jobs.merge_new_counts_job(saved, None, lines, stops,
                                      os.path.join(scratch, "m1"), os.path.join(scratch, "l1"))
    state = {(r["w1"], r["w2"], r["w3"]): (r["r0"], r["r1"]) for r in first.collect()}
    assert state
    # The merged table becomes the saved counts; the same lines arrive again.
    again_saved = first.select(F.lit(1).cast("bigint").alias("batch_id"), "w1", "w2", "w3", "r0", "r1")
    ledger = spark.read.parquet(os.path.join(scratch, "l1"))
    second = jobs.merge_new_counts_job(again_saved, ledger, lines, stops,
                                       os.path.join(scratch, "m2"), os.path.join(scratch, "l2"))
    assert {(r["w1"], r["w2"], r["w3"]): (r["r0"], r["r1"]) for r in second.collect()} == state
    assert {r["origin"] for r in second.collect()} == {"old"}


def test_count_job_writes_counts_and_quarantine(spark, small_dir, scratch):
    lines = queries.table(spark, small_dir, "ngram_lines")
    stops = queries.table(spark, small_dir, "stop_words")
    counts = jobs.count_trigrams_job(lines, stops, os.path.join(scratch, "c"), os.path.join(scratch, "q"))
    quarantine = spark.read.parquet(os.path.join(scratch, "q"))
    assert counts.count() == queries.total_counts_query(spark, small_dir).count()
    assert quarantine.count() == queries.quarantine_bad_lines(spark, small_dir).count()
    assert counts.where("r <= 0").count() == 0


def test_model_does_not_depend_on_partitioning(spark, small_dir):
    from heldout.plans.model import trigram_model
    lines = queries.table(spark, small_dir, "ngram_lines")
    stops = queries.table(spark, small_dir, "stop_words")
    a = sorted(tuple(r) for r in trigram_model(lines, stops).collect())
    b = sorted(tuple(r) for r in trigram_model(lines.repartition(17, "value").sortWithinPartitions("value"),
                                                stops).collect())
    assert a == b and a


def test_merging_the_same_lines_again_and_again(spark, small_dir, scratch):
    stops = queries.table(spark, small_dir, "stop_words")
    line = spark.createDataFrame([(1, "corpus/en/a.seq", "x y z\t2000\t5\t1\t1")], "line_id long, source_file string, value string")
    other = spark.createDataFrame([(2, "corpus/en/a.seq", "x y z\t2001\t2\t1\t1")], line.schema)
    saved, ledger, totals = queries.saved_half_counts(spark, small_dir).limit(0), None, []
    for run, lines in enumerate((line, line, line, other, line, other)):
        merged = jobs.merge_new_counts_job(saved, ledger, lines, stops, f"{scratch}/m{run}", f"{scratch}/l{run}")
        totals.append(merged.first()["r"])
        saved = merged.select(F.lit(1).cast("bigint").alias("batch_id"), "w1", "w2", "w3", "r0", "r1")
        ledger = spark.read.parquet(f"{scratch}/l{run}")
    assert totals == [5, 5, 5, 7, 7, 7]


def test_order_model_job_ranks_and_writes_one_sorted_file(spark, scratch):
    rows = ["b a x\t0.5", "a b y 1\t0.25", "a b x\t0.25", "a b z\t1.0E-4", "a b q\t-1.0", "broken", "a a é\t0.5"]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id long, value string").repartition(5, "line_id")
    ranked = jobs.order_model_job(lines, f"{scratch}/out")
    assert sorted((r.line_id, r["rank"]) for r in ranked.collect()) == [(0, 1), (1, 2), (2, 1), (3, 3), (4, 4), (6, 1)]
    files = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{scratch}/out/{files[0]}", encoding="utf-8") as file:
        assert file.read().splitlines() == [
            "a a é\t0.5", "a b x\t0.25", "a b y\t0.25", "a b z\t1.0E-4", "a b q\t-1.0", "b a x\t0.5"]


def test_single_file_is_sorted_where_it_is_written(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from heldout.sources.model_text import write_model_text
    plans = []
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, *a, **k: plans.append(
        self._df._jdf.queryExecution().optimizedPlan().toString()))
    model = spark.createDataFrame([("a", "b", "c", 0.5)], "w1 string, w2 string, w3 string, p double")
    write_model_text(model, f"{scratch}/x")
    assert "Repartition 1, false" not in plans[0]
    assert plans[0].index("Sort [") < plans[0].index("Repartition 1, true")


def test_planning_a_documents_report_runs_no_job(spark, small_dir):
    from heldout.plans.model import document_occurrences
    tracker = spark.sparkContext.statusTracker()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = len(tracker.getJobIdsForGroup(None))
    document_occurrences(docs)
    assert len(tracker.getJobIdsForGroup(None)) == before
