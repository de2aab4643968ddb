"""The counts table between the counting and estimation steps.

Estimation can restart from this table without reading the corpus again.  It
is Parquet with an explicit schema; writing to an existing folder fails
instead of overwriting or appending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD = T.StringType()
COUNT = T.LongType()


def counts_schema(by: Sequence[str] = ("corpus",)) -> T.StructType:
    """``by`` columns (strings), the three words, then ``r0, r1, r``."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in by]
        + [T.StructField(w, WORD) for w in ("w1", "w2", "w3")]
        + [T.StructField(c, COUNT) for c in ("r0", "r1", "r")])


def save_counts(counts: DataFrame, path: str, by: Sequence[str] = ("corpus",)) -> None:
    """Write counts to a new folder; fails if it exists."""
    schema = counts_schema(by)
    counts.select(*[counts[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("errorifexists").parquet(path)


def load_counts(spark: SparkSession, path: str, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Read counts back with the schema given explicitly (no inference)."""
    return spark.read.schema(counts_schema(by)).parquet(path)


SAVED_COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("w1", WORD), T.StructField("w2", WORD), T.StructField("w3", WORD),
    T.StructField("r0", COUNT), T.StructField("r1", COUNT),
])


def load_saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-batch half counts written by earlier counting runs, with their schema."""
    return spark.read.schema(SAVED_COUNTS_SCHEMA).parquet(path)
