"""Half counts saved by earlier counting runs: clean, audit and merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGRAM = ["w1", "w2", "w3"]


def combine_batches(saved: DataFrame) -> DataFrame:
    """One row per trigram: exact repeated rows once, then all batches added.

    A restarted write repeated some rows exactly; those count once.  The same
    trigram in different batches adds up.  Zero totals are kept here.
    """
    return (saved.select("batch_id", *TRIGRAM, "r0", "r1").distinct()
            .groupBy(*TRIGRAM)
            .agg(F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1")))


def saved_totals(saved: DataFrame) -> DataFrame:
    """Combined saved counts with ``r = r0 + r1``, zero totals dropped."""
    combined = combine_batches(saved).withColumn("r", F.col("r0") + F.col("r1"))
    return combined.where(F.col("r") > 0)


def audit_saved_counts(saved: DataFrame) -> DataFrame:
    """Trigrams with exact repeats, zero rows, or rows in several batches.

    ``repeats`` = rows beyond the first among identical rows, ``zero_rows`` =
    distinct rows with ``r0 = r1 = 0``, ``batches`` = distinct batch ids.
    """
    copies = saved.groupBy("batch_id", *TRIGRAM, "r0", "r1").agg(F.count(F.lit(1)).alias("_copies"))
    per_trigram = copies.groupBy(*TRIGRAM).agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats"),
        F.count_if((F.col("r0") == 0) & (F.col("r1") == 0)).alias("zero_rows"),
        F.count_distinct("batch_id").alias("batches"))
    return per_trigram.where((F.col("repeats") > 0) | (F.col("zero_rows") > 0) | (F.col("batches") > 1))


def merge_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new half counts into old ones by trigram.

    ``old`` and ``new`` have one row per trigram with ``r0, r1``.  Sums add, a
    missing side adds 0, merged zero totals are dropped, and ``origin`` says
    where the trigram was present: ``old``, ``new`` or ``both``.
    """
    both = (old.select(*TRIGRAM, "r0", "r1", F.lit("old").alias("origin"))
            .unionByName(new.select(*TRIGRAM, "r0", "r1", F.lit("new").alias("origin"))))
    origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(F.lit("both"))
    out = both.groupBy(*TRIGRAM).agg(F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1"),
                                     origin.alias("origin"))
    out = out.withColumn("r", F.col("r0") + F.col("r1")).where(F.col("r") > 0)
    return out.select(*TRIGRAM, "r0", "r1", "r", "origin")


def compare_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trigram by trigram: ``p_old``, ``p_new`` and ``removed``/``added``/``same``/``changed``."""
    o = old.select(*TRIGRAM, F.col("p").alias("p_old"), F.lit(True).alias("_old"))
    n = new.select(*TRIGRAM, F.col("p").alias("p_new"), F.lit(True).alias("_new"))
    both = o.join(n, TRIGRAM, "full_outer")
    status = (F.when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("p_old") == F.col("p_new"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return both.select(*TRIGRAM, "p_old", "p_new", status.alias("status"))
