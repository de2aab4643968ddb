"""Interpolation weights: how far to trust long contexts, fitted on counts that the model did not see.

Each half of the corpus judges the other half's occurrences by four
frequencies: of the third word after its prefix, after the middle word alone,
without context, and the same for every word.  Their weights are fitted for
each range of how often the judging half has seen the prefix.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.operators.estimation import TRIGRAM
from heldout.operators.sizing import materialize

SHARES = ["f3", "f2", "f1", "f0"]


def judged_shares(counts: DataFrame) -> DataFrame:
    """``(bucket, f3, f2, f1, f0, n)``: judged occurrences by what the judging half says of them.

    ``counts`` has ``(w1, w2, w3, r0, r1)``.  ``bucket`` is 0 for prefixes that
    the judging half lacks, else the number of binary digits of their count.  A
    frequency without any base takes the value of the next shorter context.
    """
    rows = counts.select(*TRIGRAM, F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (half, own, judged)"))
    for name, keys in (("prefix", ["w1", "w2"]), ("pair", ["w2", "w3"]), ("middle", ["w2"]), ("word", ["w3"]), ("total", [])):
        sums = rows.groupBy("half", *keys).agg(F.sum("own").alias(name))
        rows = rows.join(sums, ["half", *keys])
    kinds = counts.agg((1 / F.greatest(F.count_distinct("w3"), F.lit(1))).alias("f0"))
    rows = rows.where("judged > 0").crossJoin(F.broadcast(kinds))  # one row
    for share, part, base, shorter in (("f1", "word", "total", "f0"), ("f2", "pair", "middle", "f1"), ("f3", "own", "prefix", "f2")):
        rows = rows.withColumn(share, F.when(F.col(base) > 0, F.col(part) / F.col(base)).otherwise(F.col(shorter)))
    bucket = F.when(F.col("prefix") == 0, 0).otherwise(F.length(F.bin("prefix")))
    return rows.groupBy(bucket.cast("int").alias("bucket"), *SHARES).agg(F.sum("judged").alias("n"))


def _best_weights(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The weights, at least 0 and adding up to 1, that maximise the second-order picture of the likelihood at ``weights``."""
    curve = curve + np.eye(4) * 1e-9 * max(np.trace(curve), 1e-300)
    target, best = slope + curve @ weights, (-np.inf, weights)
    for size in range(1, 5):
        for used in map(list, combinations(range(4), size)):
            system = np.block([[curve[np.ix_(used, used)], np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]])
            try:
                found = np.linalg.solve(system, np.append(target[used], 1))[:size]
            except np.linalg.LinAlgError:
                continue
            if (found >= 0).all():
                x = np.zeros(4)
                x[used] = found
                best = max(best, (float(target @ x - x @ curve @ x / 2), x), key=lambda b: b[0])
    return best[1]


def fit_weights(judged: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``(bucket, occurrences, a3, a2, a1, a0, perplexity)``: the likeliest weights of each bucket.

    Newton's method: every round is one aggregation over the judged shares and
    sends some twenty numbers for each bucket, of which there are at most 64, to
    the driver.  The likelihood never falls.  It ends when no weights can lower
    any bucket's mean log2 probability by more than ``tolerance``.
    """
    spark, judged = judged.sparkSession, materialize(judged, "judged-shares")
    schema = "bucket int, " + ", ".join(f"a{i} double" for i in (3, 2, 1, 0))
    p = sum(F.col(f"a{s[1]}") * F.col(s) for s in SHARES)
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    sums = [F.sum("n").alias("size"), F.sum(F.col("n") * F.log("p")).alias("likelihood"),
            *(F.sum(F.col("n") * F.col(s) / F.col("p")).alias(f"g{i}") for i, s in enumerate(SHARES)),
            *(F.sum(F.col("n") * F.col(SHARES[i]) / F.col("p") * F.col(SHARES[j]) / F.col("p")).alias(f"h{i}{j}") for i, j in pairs)]
    tried = {row.bucket: np.full(4, 0.25) for row in judged.select("bucket").distinct().collect()}
    best: dict[int, tuple[float, float, np.ndarray]] = {}  # likelihood, size, weights
    aims: dict[int, np.ndarray] = {}
    while tried:
        table = spark.createDataFrame([(b, *map(float, a)) for b, a in tried.items()], schema)
        for row in judged.join(F.broadcast(table), "bucket").withColumn("p", p).groupBy("bucket").agg(*sums).collect():
            b, weights = row.bucket, tried[row.bucket]
            if b in best and row.likelihood < best[b][0]:  # too far: go half the way
                aims[b] = (aims[b] + best[b][2]) / 2
            else:
                best[b] = row.likelihood, row["size"], weights
                slope = np.array([row[f"g{i}"] for i in range(4)])
                if slope.max() / row["size"] - 1 <= tolerance * np.log(2) / 2:  # bounds what any weights can gain
                    del tried[b]
                    continue
                curve = np.zeros((4, 4))
                for i, j in pairs:
                    curve[i, j] = curve[j, i] = row[f"h{i}{j}"]
                aims[b] = _best_weights(weights, slope, curve)
            tried[b] = best[b][2] + 0.99 * (aims[b] - best[b][2])  # all weights stay above 0, so no probability is 0
    return spark.createDataFrame([(b, int(size), *map(float, a), float(2 ** (-likelihood / size / np.log(2)))) for b, (likelihood, size, a) in sorted(best.items())],
                                 "bucket int, occurrences long, a3 double, a2 double, a1 double, a0 double, perplexity double")
