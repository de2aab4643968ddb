"""Deleted (two-way held-out) estimation of trigram probabilities.

Notation: a record carries ``occurrences`` and a ``section`` (half 0 or 1).
Per trigram, ``r0`` and ``r1`` are its half counts and ``r = r0 + r1``.  For a
count ``c > 0`` and half ``s``, ``n_s(c)`` is the number of trigrams seen
exactly ``c`` times in half ``s`` and ``t_s(c)`` their total count in the other
half.  With ``N`` the corpus size, the class probability is

    P(c) = (t0(c) + t1(c)) / (N * (n0(c) + n1(c)))

and a trigram gets ``p = P(r)`` by its total count, or ``0.0`` when no class
``c = r`` exists.  ``p`` estimates the joint probability of the trigram and is
deliberately not normalised.

Every function takes ``by``: the columns that separate independent models
(``("corpus",)`` for the n-gram corpora, ``("lang",)`` per language, ``()`` for
one model over everything).  Aggregations are partial-then-final, so a hot
trigram or count never sends all its rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions.columns import joined_words, with_words
from heldout.operators.sizing import join_keys_null_safe

TRIGRAM = ["w1", "w2", "w3"]


def section_counts(records: DataFrame, by: Sequence[str] = ("corpus",), joined: bool = False) -> DataFrame:
    """Sum each trigram's occurrences per half, across years and files.

    Records with a null count are left out; a half without records gives 0.
    With ``joined`` the words, which must be neither null nor hold spaces, are
    grouped as one string, which takes less memory and shuffle.
    """
    if joined:
        one = records.select(*by, joined_words(*TRIGRAM).alias("_joined"), "section", "occurrences")
        return with_words(_half_sums(one, [*by, "_joined"]), "_joined", *TRIGRAM).select(*by, *TRIGRAM, "r0", "r1")
    return _half_sums(records, [*by, *TRIGRAM])


def _half_sums(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    occ = F.col("occurrences")
    return (records.where(occ.isNotNull())
            .groupBy(*keys)
            .agg(F.sum(F.when(F.col("section") == 0, occ).otherwise(F.lit(0))).cast("bigint").alias("r0"),
                 F.sum(F.when(F.col("section") == 1, occ).otherwise(F.lit(0))).cast("bigint").alias("r1")))


def total_counts(half_counts: DataFrame) -> DataFrame:
    """Add ``r = r0 + r1`` and drop trigrams whose total is zero."""
    return (half_counts.withColumn("r", F.col("r0") + F.col("r1"))
            .where(F.col("r") > 0))


def corpus_size(counts: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """``n`` = total occurrences after filtering, and the number of trigrams."""
    return counts.groupBy(*by).agg(F.sum("r").cast("bigint").alias("n"),
                                   F.count(F.lit(1)).alias("trigrams"))


def held_out_pairs(counts: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """One row per trigram and half it occurs in: its count there and in the other half."""
    pairs = counts.select(*by, F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (section, r, other)"))
    return pairs.where(F.col("r") > 0)


def class_statistics(pairs: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Per count ``r``: ``n0, n1`` (frequency of frequencies) and ``t0, t1`` (held-out mass)."""
    s = F.col("section")
    zero = F.lit(0).cast("bigint")
    return pairs.groupBy(*by, "r").agg(
        F.count_if(s == 0).alias("n0"),
        F.count_if(s == 1).alias("n1"),
        F.sum(F.when(s == 0, F.col("other")).otherwise(zero)).cast("bigint").alias("t0"),
        F.sum(F.when(s == 1, F.col("other")).otherwise(zero)).cast("bigint").alias("t1"),
    )


def count_of_counts(pairs: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """How many trigram types occur exactly ``r`` times in each half."""
    return class_statistics(pairs, by).select(*by, "r", "n0", "n1")


def held_out_mass(pairs: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Other-half count of the trigrams seen exactly ``r`` times in each half."""
    return class_statistics(pairs, by).select(*by, "r", "t0", "t1")


def class_probability(n: str | int) -> F.Column:
    """``(t0 + t1) / (N (n0 + n1))`` in doubles, so large products neither wrap nor fail.

    Both operands stay exact below 2^53, so the result equals the rounded
    quotient of the exact integers.  ``n`` is a column name or a fixed size.
    """
    size = F.lit(float(n)) if isinstance(n, int) else F.col(n).cast("double")
    held = F.col("t0") + F.col("t1")
    return F.when(held == 0, F.lit(0.0)).otherwise(
        held.cast("double") / (size * (F.col("n0") + F.col("n1")).cast("double")))


def _with_size(classes: DataFrame, sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    sizes = sizes.select(*by, "n")
    if not by:
        # A global aggregate has exactly one row.
        return classes.crossJoin(F.broadcast(sizes))
    # One row per model on the right: the planner broadcasts it.
    return join_keys_null_safe(classes, sizes, by, "inner")


def class_table(classes: DataFrame, sizes: DataFrame, by: Sequence[str] = ("corpus",),
                n: int | None = None) -> DataFrame:
    """All class statistics with the corpus size and the class probability."""
    table = _with_size(classes, sizes, by)
    return table.select(*by, "r", "n0", "n1", "t0", "t1", "n",
                        class_probability(n if n is not None else "n").alias("p"))


def deleted_estimate(classes: DataFrame, sizes: DataFrame | None = None,
                     by: Sequence[str] = ("corpus",), n: int | None = None) -> DataFrame:
    """Class probability per ``(by, r)``; ``N`` is the computed size or a fixed ``n``."""
    if n is not None:
        return classes.select(*by, "r", class_probability(n).alias("p"))
    if sizes is None:
        raise ValueError("give the corpus sizes or a fixed n")
    return _with_size(classes, sizes, by).select(*by, "r", class_probability("n").alias("p"))


def assign_probabilities(counts: DataFrame, class_probs: DataFrame,
                         by: Sequence[str] = ("corpus",), keep: Sequence[str] = ()) -> DataFrame:
    """Give each trigram ``p = P(r)`` by its total count, or 0.0 when no class matches.

    A many-to-one left join on ``(by, r)``.  The class table has at most about
    ``2 * sqrt(N)`` rows per model (``k`` distinct half counts need at least
    ``k (k + 1) / 2`` occurrences), and it is broadcast after a row-count check,
    so the trigram side is never shuffled by ``r`` — where the count 1 alone
    holds most trigrams.
    """
    probs = class_probs.select(*by, "r", "p")
    joined = join_keys_null_safe(counts, probs, [*by, "r"], "left", broadcast_small=True)
    return joined.select(*by, *TRIGRAM, *keep, "r", F.coalesce(F.col("p"), F.lit(0.0)).alias("p"))


def estimate(counts: DataFrame, by: Sequence[str] = ("corpus",), n: int | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Counts ``(by, w1, w2, w3, r0, r1, r)`` to probabilities ``(by, w1, w2, w3, r, p)``.

    ``keep`` names further count columns (such as ``r0, r1``) to carry along.
    """
    classes = class_statistics(held_out_pairs(counts, by), by)
    probs = deleted_estimate(classes, corpus_size(counts, by) if n is None else None, by, n)
    return assign_probabilities(counts, probs, by, keep)
