"""Size checks before a broadcast, and materialisation of shared results."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.  The tables
# broadcast here (stop lists, class probabilities, per-partition summaries)
# hold a few bytes to a few dozen bytes per row, so this stays far below the
# memory of one executor.
BROADCAST_ROW_LIMIT = 2_000_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Counting runs a job on the (small) lookup side only.  When the check fails
    the frame is returned unmarked and the planner picks a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one run's tables."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return f"{root.rstrip('/')}/heldout-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage at a step boundary (as the counting job's output
    does), so a lost executor only repeats work after it, and later steps read
    a columnar table with statistics and column pruning.  Without a configured
    checkpoint folder the frame is persisted instead.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                        broadcast_small: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null group is a group).

    Returns the left columns followed by the right non-key columns.  Spark
    still plans ``<=>`` keys as an equi-join (hash or broadcast).  With
    ``broadcast_small`` the right side is broadcast if its row count passes
    ``small_enough_to_broadcast``.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key is needed")
    tagged = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          *[c for c in right.columns if c not in keys])
    if broadcast_small:
        tagged = small_enough_to_broadcast(tagged)
    cond = [left[k].eqNullSafe(tagged[f"_k_{k}"]) for k in keys]
    joined = left.join(tagged, on=cond, how=how)
    return joined.drop(*[f"_k_{k}" for k in keys])


#: Rows that grow many times over in a task come from at most about this many bytes of a file.
GROWING_BYTES = 8 << 20
#: No table is that large: Spark's estimate where it does not know a size.
UNKNOWN_BYTES = 1 << 50


def spread_before_growth(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` so finely that what each task makes of its rows can be grouped in memory.

    A frame of unknown size is returned unchanged.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size >= UNKNOWN_BYTES:
        return df
    least = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, min(size // GROWING_BYTES, 10_000)), *[F.col(c) for c in df.columns])


#: Inputs below this size are spread over the cores; larger ones arrive in many splits.
SMALL_INPUT_BYTES = 1 << 30
#: A task gets about this many bytes of a file at most, so that its time and memory do not grow with the table.
SPREAD_BYTES = 8 << 20


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small scan, which may be a file of one or two row groups, over the cores.

    The size comes from the plan's statistics, so no job runs to find it.  A
    large input is returned unchanged; a small one is hash-partitioned on all
    its columns, which is deterministic on retry without the local sort a
    round-robin repartition needs.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size >= SMALL_INPUT_BYTES:
        return df
    least = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, size // SPREAD_BYTES), *[F.col(c) for c in df.columns])
