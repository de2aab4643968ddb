"""Find the rows of a large table that belong to a set of ids without shuffling the table.

The ids mark positions of a fixed-size bit map, which is broadcast: at most
``BITS / 64`` rows however many ids there are.  Rows whose bit is not set are
surely not in the set; only the others need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))


def _marked(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` as a struct column beside the 64 bits of their place, and whether their own bit is set."""
    word = F.floor(_bit(ids.columns[0]) / 64)
    place = F.pmod(_bit(ids.columns[0]), F.lit(64)).cast("int")
    bits = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    held = rows.select(F.struct("*").alias("row"), _bit(id_col).alias("bit"))
    held = held.join(F.broadcast(bits), F.floor(F.col("bit") / 64) == F.col("word"), "left")
    mine = F.call_function("getbit", F.col("bits"), F.pmod("bit", F.lit(64)).cast("int"))
    return held, F.coalesce(mine == 1, F.lit(False))


def rows_that_may_match(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """All rows whose id is in the one column of ``ids``, and few others."""
    held, marked = _marked(rows, id_col, ids)
    return held.filter(marked).select("row.*")


def rows_without(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Exactly the rows whose id is not in the one column of ``ids``; null ids stay."""
    held, marked = _marked(rows, id_col, ids)
    doubtful = held.filter(marked).join(ids.toDF("dropped_id"), F.col(f"row.{id_col}") == F.col("dropped_id"), "left_anti")
    return held.filter(~marked).select("row.*").unionByName(doubtful.select("row.*"))
