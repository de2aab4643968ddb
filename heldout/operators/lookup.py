"""Next-word questions asked of a ranked model.

A ranked model has ``(by, w1, w2, w3, p, rank)``: ``rank`` is the 1-based
position of ``w3`` among the continuations of its prefix ``(w1, w2)``, by
``p`` descending, then ``w3`` ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.operators.ordering import rank_continuations
from heldout.operators.sizing import materialize

PREFIX = ["w1", "w2"]
#: Requests for one prefix that are answered together.
SHARE_REQUESTS = 256
#: Ranks of one prefix that are looked up together.
SHARE_RANKS = 4096
#: Answers, and ranks looked up for shares of requests, that one task gives on average.
TASK_ANSWERS = 4_000_000
TASK_LOOKUPS = 1_000_000
#: More tasks than this are never planned; they get more answers each instead.
MOST_TASKS = 20_000


def next_words(model: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """All continuations of every prefix with ``rank`` and ``continuations``.

    ``model`` has ``(by, w1, w2, w3, p)``.  Ranks and prefix sizes come from
    one window over the prefixes when none is hot; otherwise from the
    range-sort ranking and an aggregation joined back on the prefix, where
    adaptive execution splits the partition of a hot prefix across tasks.
    """
    ranked = rank_continuations(model, by, continuations="continuations")
    return ranked.select(*by, *PREFIX, "w3", "p", "rank", "continuations")


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    """The ``k`` likeliest continuations of every prefix (all of them if fewer)."""
    return ranked.where(F.col("rank") <= k)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests repeated in full count once."""
    return requests.dropDuplicates()


def answer_requests(ranked: DataFrame, requests: DataFrame,
                    by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Each request's ``k`` likeliest next words (all when ``k`` is null, none when ``k <= 0``).

    A request matches model rows whose ``w1`` and ``w2`` are exactly equal;
    a null ``w2`` matches nothing.  Requests repeated in full are answered
    once.  A prefix found under several ``by`` groups answers from each, with
    each group's own ranks.

    Requests for the same prefix and ``k`` have the same answers, so the model
    meets shares of at most about ``SHARE_REQUESTS`` of them, and only the
    answers of a share are repeated for its requests.  A long prefix is cut
    into slices of ``SHARE_RANKS`` ranks.  The number of tasks follows from the
    number of answers, which may be far larger than the tables, and shares and
    slices are dealt to them one by one: a prefix with many continuations that
    many ask for is answered by many tasks.
    """
    spark = ranked.sparkSession
    everything = F.lit((1 << 31) - 1).cast("long")  # no rank is higher
    asked = distinct_requests(requests).select(
        "request_id", "w1", "w2", F.coalesce(F.col("k").cast("long"), everything).alias("_k")).where("_k > 0")
    alike = ["w1", "w2", "_k"]
    lengths = ranked.groupBy(*PREFIX).agg(F.max("rank").cast("long").alias("_length"))
    counted = asked.groupBy(*alike).agg(F.count(F.lit(1)).alias("_asked")).join(lengths, PREFIX).select(
        *alike, "_asked", F.ceil(F.col("_asked") / SHARE_REQUESTS).alias("_shares"), "_length",
        F.least("_k", "_length").alias("_reach"))
    counted = materialize(counted, "asked-prefixes")
    # As doubles: the products may be beyond a long.
    size = counted.agg(F.sum(F.col("_asked").cast("double") * F.col("_reach")).alias("answers"),
                       F.sum(F.col("_shares").cast("double") * F.col("_length")).alias("lookups")).first()
    least = spark.sparkContext.defaultParallelism
    lookup_tasks, answer_tasks = (max(least, min(int((rows or 0) // share), MOST_TASKS)) for rows, share in (
        (size["lookups"], TASK_LOOKUPS), (size["answers"], TASK_ANSWERS)))

    slices = F.explode(F.sequence(F.lit(0), F.floor((F.col("_reach") - 1) / SHARE_RANKS).cast("int"))).alias("_slice")
    shares = counted.select(*alike, "_reach", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1)).alias("_share"))
    looked_up = [*PREFIX, "_slice"]
    sliced = ranked.withColumn("_slice", F.floor((F.col("rank") - 1) / SHARE_RANKS).cast("int"))
    # Numbers of tasks are given, as small rows that become many would else be brought together in few.
    answers = (sliced.repartition(lookup_tasks, *looked_up)
               .join(shares.select(*alike, "_share", slices).repartition(lookup_tasks, *looked_up), looked_up)
               .where(F.col("rank") <= F.col("_k")))
    together = [*alike, "_share", "_slice"]
    grouped = (asked.join(counted, alike)
               .groupBy(*alike, "_reach", F.pmod(F.xxhash64("request_id"), F.col("_shares")).alias("_share"))
               .agg(F.collect_list(F.struct("request_id")).alias("_requests"))
               .select(*alike, "_share", "_requests", slices))
    repeated = answers.repartition(answer_tasks, *together).join(grouped.repartition(answer_tasks, *together), together)
    return repeated.select(*by, "w3", "p", "rank", F.inline("_requests")).select("request_id", *by, "w3", "p", "rank")


def answer_from_model(model: DataFrame, requests: DataFrame,
                      by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Answer requests from an unranked model ``(by, w1, w2, w3, p)``.

    Ranks are per prefix, so only the asked prefixes are ranked: the model is
    first cut to them by a semi-join, which gives the same answers as
    ranking the whole model.
    """
    asked = distinct_requests(requests)
    wanted = model.join(asked.select("w1", "w2"), ["w1", "w2"], "left_semi")
    return answer_requests(materialize(rank_continuations(wanted, by), "asked-model"), asked, by)


def prefix_summary(ranked_or_model: DataFrame, by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Per prefix: continuations, total count, summed ``p`` and the likeliest next word.

    ``best_w3`` has the highest ``p``, ties going to the smallest ``w3``; one
    aggregation, so a hot prefix is combined partially in every task.
    """
    best = F.min(F.struct((-F.col("p")).alias("neg_p"), F.col("w3").alias("w3")))
    out = ranked_or_model.groupBy(*by, *PREFIX).agg(
        F.count(F.lit(1)).alias("continuations"),
        F.sum("r").cast("bigint").alias("occurrences"),
        F.sum("p").alias("p_sum"),
        best.alias("_best"))
    return out.select(*by, *PREFIX, "continuations", "occurrences", "p_sum",
                      F.col("_best.w3").alias("best_w3"), (-F.col("_best.neg_p")).alias("best_p"))


def stored_probabilities(model_rows: DataFrame) -> DataFrame:
    """One ``p`` per trigram of a published model: repeats once, the largest ``p`` if several."""
    return model_rows.groupBy("w1", "w2", "w3").agg(F.max("p").alias("p"))


def lookup_stored(model_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer requests from a published model, ranking its stored ``p`` per prefix."""
    answers = answer_from_model(stored_probabilities(model_rows), requests, ())
    return answers.select("request_id", "w3", "p", "rank")
