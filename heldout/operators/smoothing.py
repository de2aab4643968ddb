"""Next-word models that leave no observed trigram without probability.

Deleted estimation gives frequent trigrams zero where no half has a class of
their count.  The models here start from the same counts ``(by, w1, w2, w3,
r)`` and avoid that: interpolated Kneser-Ney, whose probabilities add up to 1
after every prefix, and simple Good-Turing, which smooths the count classes.

``by`` names the columns that separate independent models, at least one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.estimation import TRIGRAM
from heldout.operators.sizing import join_keys_null_safe, materialize

CORPUS = ("corpus",)


def _discount(count: str) -> Column:
    """What absolute discounting takes off every count: ``x1 / (x1 + 2 x2)`` with ``xi`` counts of i."""
    once, twice = F.count_if(F.col(count) == 1), F.count_if(F.col(count) == 2)
    return F.when(once == 0, F.lit(0.0)).otherwise(once / (once + 2 * twice))


@dataclass(frozen=True)
class KneserNey:
    """The tables of an interpolated Kneser-Ney model; the last three serve trigrams that were never seen.

    ``trigrams``: ``r``, ``p``, ``lower_p`` and the prefix's ``backoff``.
    ``pairs``: ``lower_p`` of w3 after w2.  ``middles``: the share ``spare`` that
    w2 leaves to words never seen after it.  ``words``: the probability
    ``word_p`` of w3 without any context.

    After ``w1 w2`` an unseen w3 has ``backoff * lower_p``; ``lower_p`` of an
    unseen pair is ``spare * word_p``, or ``word_p`` if w2 is no middle word.
    """

    trigrams: DataFrame
    pairs: DataFrame
    middles: DataFrame
    words: DataFrame


def kneser_ney(counts: DataFrame, by: Sequence[str] = CORPUS) -> KneserNey:
    """Interpolated Kneser-Ney: shorter contexts count in how many different places a word occurs, not how often.

    Every step is an aggregation or a many-to-one join on words, so a frequent
    prefix is summed up in the tasks and its join is split.
    """
    counts = counts.select(*by, *TRIGRAM, "r")
    pairs = materialize(counts.groupBy(*by, "w2", "w3").agg(F.count("*").alias("k")), "pairs")
    corpora = pairs.groupBy(*by).agg(_discount("k").alias("d2"), F.count("*").alias("n_pairs"))
    words = join_keys_null_safe(pairs.groupBy(*by, "w3").agg(F.count("*").alias("places")), corpora, by)
    words = materialize(words.select(*by, "w3", (F.col("places") / F.col("n_pairs")).alias("word_p")), "words")
    middles = join_keys_null_safe(pairs.groupBy(*by, "w2").agg(F.count("*").alias("m"), F.sum("k").alias("s")), corpora, by)
    middles = materialize(middles.select(*by, "w2", "m", "s", "d2", (F.col("d2") * F.col("m") / F.col("s")).alias("spare")), "middles")
    lower = (F.greatest(F.col("k") - F.col("d2"), F.lit(0.0)) + F.col("d2") * F.col("m") * F.col("word_p")) / F.col("s")
    full = join_keys_null_safe(join_keys_null_safe(pairs, words, [*by, "w3"], broadcast_small=True), middles, [*by, "w2"], broadcast_small=True)
    pairs = materialize(full.select(*by, "w2", "w3", lower.alias("lower_p")), "pair-probabilities")

    discounts = counts.groupBy(*by).agg(_discount("r").alias("d3"))
    prefixes = counts.groupBy(*by, "w1", "w2").agg(F.sum("r").alias("total"), F.count("*").alias("kinds"))
    prefixes = join_keys_null_safe(prefixes, discounts, by).withColumn("backoff", F.col("d3") * F.col("kinds") / F.col("total"))
    rows = join_keys_null_safe(join_keys_null_safe(counts, pairs, [*by, "w2", "w3"]), prefixes, [*by, "w1", "w2"])
    p = F.greatest(F.col("r") - F.col("d3"), F.lit(0.0)) / F.col("total") + F.col("backoff") * F.col("lower_p")
    return KneserNey(rows.select(*by, *TRIGRAM, "r", p.alias("p"), "lower_p", "backoff"), pairs, middles.select(*by, "w2", "spare"), words)


def prune(trigrams: DataFrame, least_loss: float = 5.0, by: Sequence[str] = CORPUS) -> DataFrame:
    """Drop the trigrams of a Kneser-Ney model that the shorter context predicts almost as well.

    ``loss`` is the relative entropy in nats, over the whole corpus, that the
    removal of this trigram alone would cause; those below ``least_loss`` go.
    ``backoff`` of a prefix that lost some is set so that its probabilities
    still add up to 1; a prefix that lost all has no rows and a back-off of 1.
    """
    prefix = [*by, "w1", "w2"]
    sums = trigrams.groupBy(*prefix).agg(F.sum("r").alias("total"), F.count("*").alias("kinds"),
                                         (1 - F.sum("p")).alias("left"), (1 - F.sum("lower_p")).alias("lower_left"))
    p, lower, backoff, left = (F.col(c) for c in ("p", "lower_p", "backoff", "left"))
    without = (left + p) / (F.col("lower_left") + lower)
    others = F.when(backoff == 0, F.lit(0.0)).otherwise(left * F.log(backoff / without))
    judged = join_keys_null_safe(trigrams, sums, prefix).withColumn("loss", F.col("total") * (p * F.log(p / (without * lower)) + others))
    kept = materialize(judged.where(F.col("loss") >= least_loss).select(*prefix, "w3", "p", "lower_p", "loss", "backoff", "kinds"), "kept-trigrams")
    rest = kept.groupBy(*prefix).agg(F.count("*").alias("kept"), (1 - F.sum("p")).alias("left"), (1 - F.sum("lower_p")).alias("lower_left"))
    return join_keys_null_safe(kept, rest, prefix).select(
        *prefix, "w3", "p", "loss", F.when(F.col("kept") == F.col("kinds"), backoff).otherwise(left / F.col("lower_left")).alias("backoff"))


def good_turing_classes(counts: DataFrame, by: Sequence[str] = CORPUS) -> DataFrame:
    """``(by, r, n, r_star, p)`` for every count ``r``: simple Good-Turing estimates.

    ``n`` trigrams occur ``r`` times.  Small counts use their neighbours' sizes
    as they are, up to the first count where these do not differ clearly from
    the fitted line (a straight one between the logarithms of ``r`` and of the
    averaged sizes); from there on the line counts.  Trigrams that were never
    seen keep the share of those seen once.  The table has at most about
    ``2 sqrt(N)`` rows for each model.
    """
    up = Window.partitionBy(*by).orderBy("r")
    r, n = F.col("r"), F.col("n")
    classes = counts.groupBy(*by, "r").agg(F.count("*").alias("n"))
    classes = classes.withColumns({"below": F.coalesce(F.lag("r").over(up), F.lit(0)), "above": F.lead("r").over(up), "next_n": F.lead("n").over(up)})
    gap = F.coalesce("above", 2 * r - F.col("below")) - F.col("below")
    classes = classes.withColumns({"z": 2 * n / gap, "next_n": F.when(F.col("above") == r + 1, F.col("next_n"))})
    fits = classes.groupBy(*by).agg(F.regr_slope(F.log("z"), F.log(r.cast("double"))).alias("slope"), F.count("*").alias("points"),
                                    F.sum(n * r).alias("size"), F.sum(F.when(r == 1, n).otherwise(0)).alias("once"))
    rows = join_keys_null_safe(classes, fits, by)
    ratio = F.col("next_n") / n
    raw, line = (r + 1) * ratio, r * F.pow(1 + 1 / r, F.col("slope") + 1)
    differs = F.abs(raw - line) > 1.96 * (r + 1) / n * F.sqrt(F.col("next_n") * (1 + ratio))
    rows = rows.withColumn("on_line", F.max(~F.coalesce(differs, F.lit(False))).over(up))
    rows = rows.withColumn("r_star", F.when(F.col("points") == 1, r.cast("double")).when(F.col("on_line"), line).otherwise(raw))
    total = F.sum(n * F.col("r_star")).over(Window.partitionBy(*by))
    p = F.when(F.col("points") == 1, r / F.col("size")).otherwise((1 - F.col("once") / F.col("size")) * F.col("r_star") / total)
    return rows.select(*by, "r", "n", "r_star", p.alias("p"))


def good_turing(counts: DataFrame, by: Sequence[str] = CORPUS) -> DataFrame:
    """Every trigram with the estimates of its count: ``(by, w1, w2, w3, r, r_star, p)``."""
    classes = good_turing_classes(counts, by).drop("n")
    joined = join_keys_null_safe(counts.select(*by, *TRIGRAM, "r"), classes, [*by, "r"], broadcast_small=True)
    return joined.select(*by, *TRIGRAM, "r", "r_star", "p")
