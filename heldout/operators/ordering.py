"""Global order of a model and positions within groups of that order.

A window ``row_number() OVER (PARTITION BY w1, w2 ...)`` would send every row of
a prefix to one task; one prefix can hold a large share of all rows.  Instead
the rows are range-partitioned and sorted by the whole order key, so a hot
prefix is cut across many partitions, and positions are numbered in one
pass over the sorted partitions plus a small fix-up:

1. every partition numbers its rows locally (an Arrow pass that carries run
   lengths from batch to batch), and the numbered rows are written once;
2. an aggregation by partition gives each partition's row count, first and
   last key and last run length (one small row per partition), from which
   windows over that small table compute how many rows of a partition's first
   group sit in earlier partitions;
3. a broadcast of that per-partition table adds those rows to the local
   numbers.

Groups must be leading columns of the order, so each group is a contiguous
run of the sorted rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heldout.operators.sizing import materialize

# The per-partition functions of this module run in Python workers.  Ship them
# by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class OrderKey:
    """One column of a sort order."""

    name: str
    descending: bool = False
    sort_expr: Column | None = None  # sort on this expression instead of the column

    def column(self) -> Column:
        c = self.sort_expr if self.sort_expr is not None else F.col(self.name)
        return c.desc() if self.descending else c.asc()


def asc(name: str, sort_expr: Column | None = None) -> OrderKey:
    return OrderKey(name, False, sort_expr)


def desc(name: str, sort_expr: Column | None = None) -> OrderKey:
    return OrderKey(name, True, sort_expr)


def sort_globally(df: DataFrame, order: Sequence[OrderKey]) -> DataFrame:
    """Range-partition and sort ``df``; partition ``i`` precedes partition ``i + 1``."""
    return df.orderBy(*[k.column() for k in order])


def _changes(batch: pa.RecordBatch, cols: Sequence[str], prev: tuple | None) -> np.ndarray:
    """True where a row starts a new run of equal ``cols`` (null equals null)."""
    m = batch.num_rows
    change = np.zeros(m, dtype=bool)
    for c in cols:
        v = batch.column(c)
        a, b = v.slice(1), v.slice(0, m - 1)
        differ = pc.fill_null(pc.not_equal(a, b), False)
        one_null = pc.xor(pc.is_null(a), pc.is_null(b))
        change[1:] |= pc.or_(differ, one_null).to_numpy(zero_copy_only=False)
    if prev is None:
        change[0] = True
    else:
        change[0] = _key_at(batch, cols, 0) != prev
    return change


def _key_at(batch: pa.RecordBatch, cols: Sequence[str], i: int) -> tuple:
    return tuple(batch.column(c)[i].as_py() for c in cols)


def _run_numbers(batch: pa.RecordBatch, cols: Sequence[str], prev: tuple | None,
                 carried: int) -> np.ndarray:
    """1-based number of each row within its run, continuing a run from the last batch."""
    idx = np.arange(batch.num_rows)
    starts = np.maximum.accumulate(np.where(_changes(batch, cols, prev), idx, -1))
    return np.where(starts >= 0, idx - starts + 1, carried + idx + 1)


def _local_numbers(levels: dict[str, Sequence[str]]):
    def number(batches):
        pid = TaskContext.get().partitionId()
        pos = 0
        last: dict[str, tuple | None] = {name: None for name in levels}
        run_len: dict[str, int] = {name: 0 for name in levels}
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            arrays.append(pa.array(np.full(m, pid, dtype=np.int32)))
            arrays.append(pa.array(pos + np.arange(m, dtype=np.int64)))
            names += ["_pid", "_pos"]
            for name, cols in levels.items():
                run = _run_numbers(batch, cols, last[name], run_len[name])
                arrays.append(pa.array(run.astype(np.int64)))
                names.append(f"_lr_{name}")
                run_len[name] = int(run[-1])
                last[name] = _key_at(batch, cols, m - 1)
            pos += m
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return number


# Groups of at most this many rows may be numbered by a window in one task.
WINDOW_GROUP_ROWS = 1_000_000


def largest_group_bound(df: DataFrame, cols: Sequence[str], buckets: int) -> tuple[int, int]:
    """An upper bound on the rows of any group of ``cols``, and the rows in all.

    Groups are hashed into ``buckets`` buckets; a bucket's row count bounds
    every group in it.  Each task combines its rows into at most one row per
    bucket before the shuffle, so the check moves little data however many
    groups there are, and a hot group never meets in one task.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))
    sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    row = sizes.agg(F.max("_size").alias("largest"), F.sum("_size").alias("total")).first()
    return int(row["largest"] or 0), int(row["total"] or 0)


def _number_by_window(df: DataFrame, order: Sequence[OrderKey], ranks: dict[str, Sequence[str]],
                      sizes: dict[str, Sequence[str]]) -> DataFrame:
    out = df
    for name, cols in ranks.items():
        within = Window.partitionBy(*cols).orderBy(*[k.column() for k in order[len(cols):]])
        out = out.withColumn(name, F.row_number().over(within))
    for name, cols in sizes.items():
        out = out.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*cols)))
    return out


def _sizes_by_join(df: DataFrame, sizes: dict[str, Sequence[str]]) -> DataFrame:
    from heldout.operators.sizing import join_keys_null_safe
    out = df
    for name, cols in sizes.items():
        # Group sizes come from a partial-then-final aggregation; in the join
        # back, adaptive execution splits the partition of a hot group.
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
        out = join_keys_null_safe(out, counted, cols, "inner")
    return out


def number_in_order(df: DataFrame, order: Sequence[OrderKey],
                    ranks: dict[str, Sequence[str]],
                    positions: dict[str, Sequence[str]] | None = None,
                    window_group_rows: int = WINDOW_GROUP_ROWS,
                    sizes: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add 1-based positions within groups of a global order.

    ``ranks`` maps an int output column to the group columns it numbers
    within; ``positions`` does the same for bigint columns (use ``[]`` for the
    position in the whole order).  Every group must be a leading part of
    ``order``.  Rows equal in every order column may take their numbers in
    either order.

    When only ranks are asked for and no group can be large — a hashed upper
    bound of at most ``window_group_rows`` rows, or a quarter of an average
    shuffle partition if that is more — a window over the groups numbers
    them in one shuffle.
    Otherwise (a hot group, or positions over whole groups) the range-sort
    numbering below cuts every group across partitions.  ``sizes`` maps
    further bigint columns to group columns whose row count they receive.
    """
    sizes = dict(sizes or {})
    if not positions and window_group_rows > 0:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fits = True
        for cols in ranks.values():
            bound, total = largest_group_bound(df, cols, 64 * partitions)
            fits = fits and bound <= max(window_group_rows, total // (4 * partitions))
        if fits:
            return _number_by_window(df, order, ranks, sizes)
    if sizes:
        return _sizes_by_join(number_in_order(df, order, ranks, positions, 0), sizes)
    positions = dict(positions or {})
    levels = {**ranks, **positions}
    order_names = [k.name for k in order]
    for name, cols in levels.items():
        if list(cols) != order_names[:len(cols)]:
            raise ValueError(f"group of {name!r} must lead the order: {cols} vs {order_names}")

    # One pass over the sorted partitions numbers rows locally; the result is
    # written once, so the per-partition summary and the final fix-up read the
    # same rows without sorting or numbering them again.
    local_schema = T.StructType(df.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_pos", T.LongType())] + [
        T.StructField(f"_lr_{name}", T.LongType()) for name in levels])
    numbered = materialize(
        sort_globally(df, order).mapInArrow(_local_numbers(levels), local_schema), "numbered")

    # First and last key of every partition, and the length of its last run.
    ends = [F.count(F.lit(1)).alias("_n")]
    for name, cols in levels.items():
        if cols:
            key = F.struct(*[F.col(c).alias(c) for c in cols])
            ends.append(F.min_by(key, "_pos").alias(f"_first_{name}"))
            ends.append(F.max_by(key, "_pos").alias(f"_last_{name}"))
        ends.append(F.max_by(f"_lr_{name}", "_pos").alias(f"_llen_{name}"))
    summary = numbered.groupBy("_pid").agg(*ends)
    flat = [F.col("_pid"), F.col("_n")]
    for name, cols in levels.items():
        flat += [F.col(f"_first_{name}.{c}").alias(f"_f_{name}_{c}") for c in cols]
        flat += [F.col(f"_last_{name}.{c}").alias(f"_l_{name}_{c}") for c in cols]
        flat.append(F.col(f"_llen_{name}"))
    summary = summary.select(*flat)

    # One row per partition: offsets, and for each level the carry of the
    # partition's first group from earlier partitions.  The windows below have
    # no partition key on purpose: their input has one row per partition.
    seq = Window.orderBy("_pid")
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    upto = seq.rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    carries = []
    for name, cols in levels.items():
        if not cols:
            carries.append(F.col("_offset").alias(f"_carry_{name}"))
            continue
        continues = F.lag("_pid").over(seq).isNotNull()
        for c in cols:
            continues = continues & F.lag(f"_l_{name}_{c}").over(seq).eqNullSafe(F.col(f"_f_{name}_{c}"))
        single_run = F.col(f"_llen_{name}") == F.col("_n")
        # Start of the partition's last group; null when the whole partition
        # continues the group of the previous one (it then inherits that start).
        summary = summary.withColumn(f"_cont_{name}", continues)
        last_start = F.when(~(single_run & F.col(f"_cont_{name}")),
                            F.col("_offset") + F.col("_n") - F.col(f"_llen_{name}"))
        summary = summary.withColumn(f"_ls_{name}", F.last(last_start, ignorenulls=True).over(upto))
        first_start = F.when(F.col(f"_cont_{name}"), F.lag(f"_ls_{name}").over(seq)).otherwise(F.col("_offset"))
        summary = summary.withColumn(f"_carry_{name}", F.col("_offset") - first_start)
        carries.append(F.col(f"_carry_{name}"))
        carries += [F.col(f"_f_{name}_{c}") for c in cols]
    fixups = summary.select("_pid", "_offset", *carries)

    # The fix-up table has one row per partition: a bounded broadcast.
    joined = numbered.join(F.broadcast(fixups), "_pid", "inner")
    extra = []
    for name, cols in levels.items():
        same_first = F.lit(True)
        for c in cols:
            same_first = same_first & F.col(c).eqNullSafe(F.col(f"_f_{name}_{c}"))
        value = F.col(f"_lr_{name}") + F.when(same_first, F.col(f"_carry_{name}")).otherwise(F.lit(0))
        extra.append(value.cast("int" if name in ranks else "bigint").alias(name))
    return joined.select(*df.columns, *extra)


MODEL_ORDER = [asc("w1"), asc("w2"), desc("p"), asc("w3")]


def model_order(by: Sequence[str] = ()) -> list[OrderKey]:
    """``by`` groups, then w1, w2 ascending, p descending, w3 ascending."""
    return [asc(c) for c in by] + MODEL_ORDER


def utf16_model_order(by: Sequence[str] = ()) -> list[OrderKey]:
    """The model order with words compared as UTF-16 code units (Java's String order)."""
    from heldout.functions.columns import utf16_sort_key
    words = [asc(w, utf16_sort_key(w)) for w in ("w1", "w2")]
    return ([asc(c, utf16_sort_key(c)) for c in by] + words
            + [desc("p"), asc("w3", utf16_sort_key("w3"))])


def rank_continuations(model: DataFrame, by: Sequence[str] = (), rank: str = "rank",
                       position: str | None = None, utf16: bool = False,
                       window_group_rows: int = WINDOW_GROUP_ROWS,
                       continuations: str | None = None) -> DataFrame:
    """Rank each prefix's continuations: p descending, then w3 ascending.

    ``rank`` is the 1-based position within ``(by, w1, w2)``; ``position`` (if
    named) the 1-based position within ``by`` in the whole order;
    ``continuations`` (if named) the number of trigrams of the prefix.
    ``window_group_rows`` is passed to :func:`number_in_order` (0 always uses
    the range-sort numbering).
    """
    order = utf16_model_order(by) if utf16 else model_order(by)
    prefix = [*by, "w1", "w2"]
    positions = {position: list(by)} if position is not None else None
    sizes = {continuations: prefix} if continuations is not None else None
    return number_in_order(model, order, {rank: prefix}, positions, window_group_rows, sizes)
