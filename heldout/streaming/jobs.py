"""Structured Streaming versions of the counting, quarantine and lookup jobs.

All jobs take a streaming DataFrame (``spark.readStream...``) and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off
and no input row is counted or written twice:

* every micro-batch counts its own lines and writes what they add to each
  trigram to ``<table>/additions/batch_id=<n>`` — a replayed batch rewrites the
  same folder with the same rows — and the current table is the sum of the last
  periodic snapshot and later additions, so no trigram is held in memory
  between batches; the model is published as the small table of its classes,
  joined when read;
* bad lines go to the exactly-once file sink; request answers are written
  per micro-batch to a folder that a replayed batch rewrites identically.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heldout.operators.estimation import (TRIGRAM, assign_probabilities, class_statistics, deleted_estimate,
                                          held_out_pairs, section_counts, total_counts)
from heldout.operators.lookup import answer_requests
from heldout.operators.ordering import rank_continuations
from heldout.operators.records import bad_line_reasons
from heldout.operators.sizing import join_keys_null_safe
from heldout.plans.model import CORPUS, split_records

STATISTICS = ["n0", "n1", "t0", "t1"]


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _batch_folders(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the completely written ``batch_id=<n>`` folders under ``folder`` (a metadata listing).

    A write that was interrupted leaves a folder without its ``_SUCCESS`` file.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith("batch_id=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _history(spark: SparkSession, table_path: str, until: int | None = None) -> DataFrame | None:
    """Half counts as written by the batches up to ``until``, to be summed: the last snapshot and later additions."""
    snapshots, additions = ([b for b in _batch_folders(spark, f"{table_path}/{kind}") if until is None or b <= until]
                            for kind in ("snapshots", "additions"))
    last = snapshots[-1:]
    folders = [f"{table_path}/snapshots/batch_id={b}" for b in last]
    folders += [f"{table_path}/additions/batch_id={b}" for b in additions if not last or b > last[0]]
    if not folders:
        return None
    # Each folder is read by itself: their common parent would add batch_id as a column.
    return reduce(DataFrame.unionByName, [spark.read.parquet(folder) for folder in folders])


def _summed(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """The half counts of every trigram over all that was added."""
    return history.groupBy(*by, *TRIGRAM).agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1"))


def current_counts(spark: SparkSession, table_path: str, by: Sequence[str] = CORPUS,
                   until: int | None = None) -> DataFrame:
    """The counts table as of the last finished batch, or as of batch ``until``: ``(by, w1, w2, w3, r0, r1, r)``, r > 0."""
    history = _history(spark, table_path, until)
    if history is None:
        schema = ", ".join([f"{c} string" for c in [*by, *TRIGRAM]] + ["r0 bigint", "r1 bigint"])
        return total_counts(spark.createDataFrame([], schema))
    return total_counts(_summed(history, by))


def _classes_after(spark: SparkSession, table_path: str, added: DataFrame, batch_id: int,
                   by: Sequence[str]) -> DataFrame:
    """Class statistics after a batch that added the half counts ``added``.

    They are those after the batch before, without what the trigrams of ``added``
    gave to them then, and with what they give now.  So the table of trigrams is
    only searched for those.  All are counted anew if the batch before
    left no statistics, as when publishing begins on a stream that already ran.
    """
    history = _history(spark, table_path, batch_id - 1)
    if history is None:
        return class_statistics(held_out_pairs(added, by), by)
    if batch_id - 1 not in _batch_folders(spark, f"{table_path}/classes"):
        return class_statistics(held_out_pairs(current_counts(spark, table_path, by, batch_id), by), by)
    keys = [*by, *TRIGRAM]
    old = join_keys_null_safe(history, added.select(*keys), keys, "left_semi")
    # Both states of a trigram come out of one grouping.
    both = (old.withColumns({"b0": F.col("r0"), "b1": F.col("r1")})
            .unionByName(added.withColumns({"b0": F.lit(0).cast("bigint"), "b1": F.lit(0).cast("bigint")}))
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("r0", "r1", "b0", "b1")]))
    states = both.select(*by, F.expr("stack(2, 1, r0, r1, -1, b0, b1) AS (sign, r0, r1)"))
    signed = [*by, "sign"]
    changes = class_statistics(held_out_pairs(states, signed), signed)
    changes = changes.select(*by, "r", *[(F.col("sign") * F.col(c)).alias(c) for c in STATISTICS])
    before = spark.read.parquet(f"{table_path}/classes/batch_id={batch_id - 1}")
    sums = before.unionByName(changes).groupBy(*by, "r").agg(*[F.sum(c).alias(c) for c in STATISTICS])
    return sums.where("n0 + n1 > 0")


def start_section_counts(lines: DataFrame, stop_words: DataFrame | Iterable[str], table_path: str,
                         checkpoint_path: str, seed: int = 42, by: Sequence[str] = CORPUS,
                         publish_model: bool = False, trigger: dict | None = None,
                         compact_every: int = 20) -> StreamingQuery:
    """Count trigram half totals as lines arrive; optionally publish the model after each batch.

    ``lines`` is a streaming frame of raw n-gram lines; ``stop_words`` is
    static.  Every batch writes what it adds to each trigram to
    ``<table>/additions/batch_id=<n>``; every ``compact_every`` batches the
    whole current table is also written to ``<table>/snapshots/batch_id=<n>``,
    so readers never scan more than that many batches of additions.  With
    ``publish_model`` every batch also writes the class statistics, which is all
    that :func:`published_model` needs beside the counts: a new batch may change
    every probability, but only through its class and the corpus size.
    """
    spark = lines.sparkSession
    records = split_records(lines, stop_words, seed, by)

    def publish(batch: DataFrame, batch_id: int) -> None:
        written = f"{table_path}/additions/batch_id={batch_id}"
        added = section_counts(batch, by)
        added.write.mode("overwrite").parquet(written)
        added = spark.read.schema(added.schema).parquet(written)
        if compact_every > 0 and batch_id % compact_every == compact_every - 1:
            # A batch that is run again must not read the snapshot it may have begun to write.
            history = _history(spark, table_path, batch_id - 1)
            snapshot = added if history is None else _summed(history.unionByName(added), by)
            snapshot.write.mode("overwrite").parquet(f"{table_path}/snapshots/batch_id={batch_id}")
        if publish_model:
            classes = _classes_after(spark, table_path, added, batch_id, by)
            classes.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/classes/batch_id={batch_id}")

    writer = (records.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish))
    return _start(writer, trigger)


def published_model(spark: SparkSession, table_path: str, by: Sequence[str] = CORPUS) -> DataFrame:
    """The model as of the last batch that published it, ranked: ``(by, w1, w2, w3, r, p, rank)``.

    Counts of later batches are left out, so it is consistent while the stream runs.
    """
    last = _batch_folders(spark, f"{table_path}/classes")[-1]
    classes = spark.read.parquet(f"{table_path}/classes/batch_id={last}")
    # Every occurrence is counted in the class of its trigram and half.
    sizes = classes.groupBy(*by).agg(F.sum(F.col("r") * (F.col("n0") + F.col("n1"))).alias("n"))
    model = assign_probabilities(current_counts(spark, table_path, by, last), deleted_estimate(classes, sizes, by), by)
    return rank_continuations(model, by)


def start_quarantine(lines: DataFrame, out_path: str, checkpoint_path: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append bad lines with their reason as they arrive (exactly once per line)."""
    writer = (bad_line_reasons(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", out_path))
    return _start(writer, trigger)


# Buckets of the prefix lookup table: a micro-batch reads only the buckets of
# the prefixes it asks for.
LOOKUP_BUCKETS = 256
LOOKUP_FILES = 4


def prefix_bucket(buckets: int = LOOKUP_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col("w1"), F.col("w2")), F.lit(buckets)).cast("int")


def write_prefix_lookup(ranked: DataFrame, path: str, buckets: int = LOOKUP_BUCKETS) -> None:
    """Store a ranked model partitioned by a hash bucket of its prefix.

    Rows go to their bucket first, spread over ``LOOKUP_FILES`` files each, so
    the number of files does not grow with the number of tasks.
    """
    spread = F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(LOOKUP_FILES))
    (ranked.withColumn("bucket", prefix_bucket(buckets)).repartition("bucket", spread)
     .write.partitionBy("bucket").parquet(path))


def start_request_answers(requests: DataFrame, lookup_path: str, out_path: str, checkpoint_path: str,
                          by: Sequence[str] = CORPUS, trigger: dict | None = None,
                          buckets: int = LOOKUP_BUCKETS) -> StreamingQuery:
    """Answer prefix requests as they arrive against a model fixed for the run.

    ``lookup_path`` holds the ranked model written by
    :func:`write_prefix_lookup`.  Requests with the same ``request_id`` are answered
    once, also across restarts (the de-duplication state is checkpointed).  There
    is no watermark: late requests are answered like any other.  Each
    micro-batch reads only the model buckets its prefixes fall in (at most
    ``buckets`` ids are listed on the driver) and writes its answers to
    ``<out_path>/batch_id=<n>``, which a replayed batch rewrites identically.
    """
    spark = requests.sparkSession
    asked = requests.dropDuplicates(["request_id"])  # the state holds ids only

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read several times, which would run the de-duplication again
        wanted = [r["bucket"] for r in batch.select(prefix_bucket(buckets).alias("bucket")).distinct().collect()]
        model = spark.read.parquet(lookup_path).where(F.col("bucket").isin(wanted)).drop("bucket")
        answer_requests(model, batch, by).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = (asked.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(answer))
    return _start(writer, trigger)
