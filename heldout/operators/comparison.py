"""Reports that compare trigrams with one another: phrases of a time, and misspellings that outrank the right word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.operators.estimation import TRIGRAM
from heldout.operators.ordering import asc, desc, number_in_order
from heldout.operators.sizing import join_keys_null_safe, materialize


def _deletions(word: Column) -> Column:
    """The word and what is left of it without each single character: words one edit apart share one of these."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)),
                          lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), F.when(F.length(word) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def outranking_misspellings(model: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Pairs of trigrams that differ by one character of one word, where the rarer one has the higher probability.

    ``model`` has ``(by, w1, w2, w3, r, p)``.  One row per pair: the more
    frequent trigram, the ``position`` where they differ, and the rarer one's
    ``rare_word``, ``rare_r`` and ``rare_p``.  Candidates meet by the two equal
    words and a shortened form of the third, so a frequent prefix is spread over
    as many groups as it has continuations.
    """
    rows = model.select(*by, *TRIGRAM, "r", "p", F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("position"))
    rows = rows.withColumn("word", F.get(F.array(*TRIGRAM), F.col("position") - 1))
    around = [F.when(F.col("position") != i, F.col(w)) for i, w in enumerate(TRIGRAM, 1)]
    keyed = (rows.withColumn("shorter", F.explode(_deletions(F.col("word")))).withColumn("key", F.xxhash64(*by, "position", *around, "shorter"))
             .drop("shorter"))
    rare = keyed.select("key", *[F.col(c).alias(f"rare_{c}") for c in (*by, *TRIGRAM, "r", "p", "position", "word")])
    same = [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in (*by, "position")]
    same += [(F.col(w) == F.col(f"rare_{w}")) | (F.col("position") == i) for i, w in enumerate(TRIGRAM, 1)]
    pairs = keyed.join(rare, "key").where((F.col("r") > F.col("rare_r")) & (F.col("p") < F.col("rare_p")))
    for condition in same:
        pairs = pairs.where(condition)
    return (pairs.where(F.levenshtein("word", "rare_word") == 1)
            .select(*by, *TRIGRAM, "position", "rare_word", "r", "p", "rare_r", "rare_p").distinct())


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def collocations_by_decade(records: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Trigrams whose third word follows its prefix more often than chance, ranked within each decade.

    ``score`` is the log-likelihood ratio of prefix and third word, negative
    where they meet less often than expected.  Records without a count or with a
    year that is not four digits are left out.
    """
    groups = [*by, "decade"]
    dated = (records.where(F.col("occurrences").isNotNull() & F.col("year").rlike(r"^[0-9]{4}\z"))
             .withColumn("decade", F.floor(F.col("year").try_cast("int") / 10).cast("int") * 10))
    counts = materialize(dated.groupBy(*groups, *TRIGRAM).agg(F.sum("occurrences").alias("occurrences")).where("occurrences > 0"), "decade-counts")
    rows = counts
    for name, keys in (("a", ["w1", "w2"]), ("b", ["w3"]), ("n", [])):
        sums = counts.groupBy(*groups, *keys).agg(F.sum("occurrences").alias(name))
        rows = join_keys_null_safe(rows, sums, [*groups, *keys])
    o, a, b, n = (F.col(c).cast("double") for c in ("occurrences", "a", "b", "n"))
    ratio = 2 * (_surprise(o, a * b / n) + _surprise(a - o, a * (n - b) / n) + _surprise(b - o, (n - a) * b / n)
                 + _surprise(n - a - b + o, (n - a) * (n - b) / n))
    scored = rows.withColumn("expected", a * b / n)
    scored = scored.select(*groups, *TRIGRAM, "occurrences", "expected", F.round(F.when(o < F.col("expected"), -ratio).otherwise(ratio), 6).alias("score"))
    return number_in_order(scored, [*map(asc, groups), desc("score"), *map(asc, TRIGRAM)], {"rank": groups})
