"""Delivery files under awkward names, the records table, and streams stopped while they write."""

import os
import shutil

import pytest

from heldout.operators.estimation import estimate
from heldout.operators.ordering import rank_continuations
from heldout.plans import jobs, queries
from heldout.plans.model import CORPUS, count_trigrams, split_records
from heldout.sources.ngram_files import scan_ngram_sequencefile, scan_ngram_text
from heldout.streaming import jobs as stream

NAMES = ["corpus/he/a+b c%.seq", "corpus/en/x,y %41.seq"]


def write_sequence_file(spark, scratch, name, keys):
    """PySpark writes large keys as 64-bit ones."""
    folder = f"{scratch}/written-{len(os.listdir(scratch))}"
    spark.sparkContext.parallelize([(k, f"w{k} x y\t2000\t3") for k in keys], 1).saveAsSequenceFile(folder)
    os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
    shutil.copy(f"{folder}/part-00000", f"{scratch}/in/{name}")


def test_sequence_files_keep_names_and_long_keys(spark, scratch):
    for i, name in enumerate(NAMES):
        write_sequence_file(spark, scratch, name, range((i + 1) << 33, ((i + 1) << 33) + 3))
    got = scan_ngram_sequencefile(spark, f"{scratch}/in", base=f"{scratch}/in").collect()
    assert sorted((r.line_id, r.source_file) for r in got) == [
        ((i + 1 << 33) + k, name) for i, name in enumerate(NAMES) for k in range(3)]


def test_text_files_keep_names(spark, scratch):
    for name in ("a+b.txt", "c %2B.txt"):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("one\ntwo\n")
    got = scan_ngram_text(spark, f"{scratch}/*.txt", base=scratch).collect()
    assert sorted(map(tuple, got)) == [(n, i, v) for n in ("a+b.txt", "c %2B.txt") for i, v in ((1, "one"), (2, "two"))]


def test_each_file_is_taken_once(spark, scratch):
    table = f"{scratch}/table"
    os.makedirs(f"{scratch}/in")
    assert jobs.ingest_files_job(spark, f"{scratch}/in", table).count() == 0
    write_sequence_file(spark, scratch, NAMES[0], range(3))
    assert jobs.ingest_files_job(spark, f"{scratch}/in", table).count() == 3
    # A run that ended before it listed its files leaves rows that nobody reads.
    shutil.copytree(next(os.scandir(f"{table}/records")).path, f"{table}/records/run=interrupted")
    write_sequence_file(spark, scratch, NAMES[1], range(3, 5))
    for _ in range(2):
        rows = jobs.ingest_files_job(spark, f"{scratch}/in", table).collect()
        assert sorted((r.line_id, r.corpus, r.source_file) for r in rows) == [
            (k, "he" if k < 3 else "en", NAMES[k >= 3]) for k in range(5)]


@pytest.mark.parametrize("left", ["nothing", "some", "all"])
def test_counts_survive_an_interrupted_snapshot(spark, small_dir, scratch, left):
    """The first run ends inside a snapshot write; the batch then runs again."""
    lines = queries.table(spark, small_dir, "ngram_lines").limit(300).persist()
    stops = queries.table(spark, small_dir, "stop_words")
    for part in range(2):
        lines.where(f"line_id % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/source")

    def run():
        source = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")
        stream.start_section_counts(source, stops, f"{scratch}/counts", f"{scratch}/progress",
                                    trigger={"availableNow": True}, compact_every=1).awaitTermination()

    run()
    want = sorted(map(tuple, stream.current_counts(spark, f"{scratch}/counts").collect()))
    assert want
    snapshot = f"{scratch}/counts/snapshots/batch_id=1"
    files = sorted(os.listdir(snapshot))
    lost = [f for f in files if left == "nothing" or f.strip(".").startswith("_SUCCESS")
            or (left == "some" and files.index(f) % 2)]
    for name in lost:
        os.remove(f"{snapshot}/{name}")
    for name in os.listdir(f"{scratch}/progress/commits"):
        if name.strip(".").split(".")[0] == "1":
            os.remove(f"{scratch}/progress/commits/{name}")
    assert sorted(map(tuple, stream.current_counts(spark, f"{scratch}/counts").collect())) == want
    run()
    assert sorted(map(tuple, stream.current_counts(spark, f"{scratch}/counts").collect())) == want


def test_published_model_follows_every_batch(spark, small_dir, scratch):
    """Batches change counts that earlier ones published, publishing begins late, and each model equals the batch one."""
    lines = queries.table(spark, small_dir, "ngram_lines").limit(3000).persist()
    stops = queries.table(spark, small_dir, "stop_words")
    read = None
    # The last lines repeat the first ones, so their trigrams move to other classes.
    for part, publish in ((0, False), (1, True), (0, True)):
        new = lines.where(f"line_id % 2 = {part}")
        new.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        read = new if read is None else read.unionByName(new)
        source = spark.readStream.schema(lines.schema).parquet(f"{scratch}/source")
        stream.start_section_counts(source, stops, f"{scratch}/counts", f"{scratch}/progress", publish_model=publish,
                                    trigger={"availableNow": True}, compact_every=2).awaitTermination()
        if publish:
            want = rank_continuations(estimate(count_trigrams(split_records(read, stops))), CORPUS)
            got = stream.published_model(spark, f"{scratch}/counts")
            assert got.count() > 50
            assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def _count_in_batches(spark, scratch, batches, **options):
    """Run the stream once for each batch of lines."""
    stops = spark.createDataFrame([], "corpus string, word string")
    schema = "line_id long, source_file string, value string"
    for batch in batches:
        rows = [(i, "corpus/en/a.seq", value) for i, value in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/source")
        stream.start_section_counts(source, stops, f"{scratch}/counts", f"{scratch}/progress",
                                    trigger={"availableNow": True}, **options).awaitTermination()


def test_a_published_model_needs_no_state_between_batches(spark, scratch):
    """The second batch moves one trigram to another class and leaves the other where it is."""
    _count_in_batches(spark, scratch, [["a b c\t2000\t1", "a b d\t2000\t1"], ["a b c\t2000\t2"]], publish_model=True)
    assert not os.path.exists(f"{scratch}/progress/state")
    assert sorted((r.w3, r.r) for r in stream.published_model(spark, f"{scratch}/counts").collect()) == [("c", 3), ("d", 1)]


def test_a_batch_writes_only_what_it_adds(spark, scratch):
    """Repeated lines count each time, over a snapshot as well."""
    _count_in_batches(spark, scratch, [["a b c\t2000\t5", "x y z\t2000\t1"], ["a b c\t2000\t2"], ["a b c\t2000\t2"]], compact_every=2)
    added = [spark.read.parquet(f"{scratch}/counts/additions/batch_id={n}").collect() for n in range(3)]
    assert [sorted((r.w3, r.r0 + r.r1) for r in rows) for rows in added] == [[("c", 5), ("z", 1)], [("c", 2)], [("c", 2)]]
    assert sorted((r.w3, r.r) for r in stream.current_counts(spark, f"{scratch}/counts").collect()) == [("c", 9), ("z", 1)]
