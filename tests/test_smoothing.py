"""Smoothed models and comparisons of trigrams against their SQL, their laws and values worked out by hand."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

import frames
from heldout.operators.comparison import outranking_misspellings
from heldout.operators.interpolation import fit_weights, judged_shares
from heldout.operators.smoothing import good_turing, kneser_ney, prune

COUNTS = "corpus string, w1 string, w2 string, w3 string, r long"


def keyed(df, row) -> str:
    return str([v for v, (_, kind) in zip(row, df.dtypes, strict=True) if kind != "double"])


@pytest.fixture(scope="module")
def random_counts(spark):
    rng = random.Random(7)
    words = "abcdefgh"
    counted = Counter(tuple(rng.choice(words[:rng.randint(2, 8)]) for _ in range(3)) for _ in range(600))
    return spark.createDataFrame([("c", *t, r) for t, r in counted.items()] + [(None, "x", "y", "z", 1), (None, "x", "y", "w", 3)], COUNTS)


def distribution(model, corpus, w1, w2) -> float:
    """The sum of p over all words after ``w1 w2``, unseen ones included."""
    rows = {r.w3: r for r in model["trigrams"] if (r.corpus, r.w1, r.w2) == (corpus, w1, w2)}
    lower = {r.w3: r.lower_p for r in model["pairs"] if (r.corpus, r.w2) == (corpus, w2)}
    spare = next(r.spare for r in model["middles"] if (r.corpus, r.w2) == (corpus, w2))
    backoff = next(iter(rows.values())).backoff
    return sum(rows[r.w3].p if r.w3 in rows else backoff * lower.get(r.w3, spare * r.word_p)
               for r in model["words"] if r.corpus == corpus)


def test_kneser_ney_adds_up_to_one(random_counts):
    model = {name: table.collect() for name, table in vars(kneser_ney(random_counts)).items()}
    prefixes = {(r.corpus, r.w1, r.w2) for r in model["trigrams"]}
    assert len(prefixes) > 30 and len(model["trigrams"]) == random_counts.count()
    assert all(math.isclose(distribution(model, *prefix), 1) for prefix in prefixes)
    assert all(r.p > 0 for r in model["trigrams"])


def test_kneser_ney_by_hand(spark):
    counts = spark.createDataFrame([("c", "a", "b", "x", 1), ("c", "q", "b", "x", 2), ("c", "a", "b", "y", 1)], COUNTS)
    got = {(r.w1, r.w3): r for r in kneser_ney(counts).trigrams.collect()}
    # D3 = 2 / (2 + 2); pairs: b x in 2 places, b y in 1, so D2 = 1 / (1 + 2); every word follows b only.
    lower = ((2 - 1 / 3) + 2 / 3 / 2) / 3
    assert math.isclose(got["a", "x"].lower_p, lower)
    assert math.isclose(got["a", "x"].p, 0.5 / 2 + 0.5 * lower) and math.isclose(got["q", "x"].backoff, 0.25)


def test_pruning_keeps_what_the_short_context_cannot_tell(random_counts):
    full = kneser_ney(random_counts)
    trigrams = full.trigrams.collect()
    assert prune(full.trigrams, least_loss=-1.0).count() == len(trigrams)
    kept = prune(full.trigrams, least_loss=1.0).collect()
    assert 0 < len(kept) < len(trigrams) and min(r.loss for r in prune(full.trigrams, -1.0).collect()) > -1e-9
    lower = {(r.corpus, r.w1, r.w2, r.w3): r.lower_p for r in trigrams}
    by_prefix = defaultdict(list)
    for r in kept:
        by_prefix[r.corpus, r.w1, r.w2].append((r.p, lower[r.corpus, r.w1, r.w2, r.w3], r.backoff))
    assert all(math.isclose(sum(p for p, _, _ in rows) + rows[0][2] * (1 - sum(low for _, low, _ in rows)), 1) for rows in by_prefix.values())


def test_good_turing_keeps_a_share_for_the_unseen(random_counts):
    rows = [r for r in good_turing(random_counts).collect() if r.corpus == "c"]
    once, size = sum(r.r == 1 for r in rows), sum(r.r for r in rows)
    assert math.isclose(sum(r.p for r in rows), 1 - once / size)
    assert all(r.p > 0 for r in rows) and len({(r.r, r.p) for r in rows}) == len({r.r for r in rows})
    assert {r.p for r in good_turing(random_counts.where("corpus = 'c' AND r = 1")).collect()} == {1 / once}


def test_misspellings_one_character_apart(spark):
    rows = [("c", "a", "b", "word", 9, 0.1), ("c", "a", "b", "wrd", 2, 0.2), ("c", "a", "b", "w𝄞rd", 3, 0.3), ("c", "a", "b", "wrod", 1, 0.9),
            ("c", "a", "b", "words", 1, 0.05), ("c", "", "b", "k", 5, 0.0), ("c", "𝄞", "b", "k", 1, 0.5), ("d", "a", "b", "wor", 1, 0.9),
            (None, "a", "b", "aa", 4, 0.1), (None, "a", "b", "aaa", 3, 0.2)]
    got = outranking_misspellings(spark.createDataFrame(rows, f"{COUNTS}, p double")).collect()
    assert sorted((r.w1, r.w3, r.position, r.rare_word) for r in got) == [
        ("", "k", 1, "𝄞"), ("a", "aa", 3, "aaa"), ("a", "word", 3, "wrd"), ("a", "word", 3, "w𝄞rd"), ("a", "wrd", 3, "wrod")]


def plain_weights(rows: list[tuple]) -> float:
    """The least mean negative log2 probability, by many rounds of expectation-maximisation."""
    weights, size = [0.25] * 4, sum(n for *_, n in rows)
    for _ in range(4000):
        gains = [0.0] * 4
        for *shares, n in rows:
            p = sum(a * f for a, f in zip(weights, shares, strict=True))
            gains = [g + n * a * f / p for g, a, f in zip(gains, weights, shares, strict=True)]
        weights = [g / size for g in gains]
    return -sum(n * math.log2(sum(a * f for a, f in zip(weights, shares, strict=True))) for *shares, n in rows) / size


def test_interpolation_weights_are_the_likeliest(spark):
    rng = random.Random(11)
    counted = Counter(tuple(rng.choice("abcdefgh"[:rng.randint(2, 8)]) for _ in range(3)) for _ in range(400))
    counts = spark.createDataFrame([(*t, rng.randint(0, r), r) for t, r in counted.items()], "w1 string, w2 string, w3 string, r0 long, r1 long")
    judged = judged_shares(counts)
    rows = defaultdict(list)
    for r in judged.collect():
        rows[r.bucket].append((r.f3, r.f2, r.f1, r.f0, r.n))
    assert sum(r[-1] for rows_ in rows.values() for r in rows_) == sum(r.r0 + r.r1 for r in counts.collect())
    fitted = fit_weights(judged).collect()
    assert len(fitted) == len(rows) > 3
    for row in fitted:
        weights = [row.a3, row.a2, row.a1, row.a0]
        assert math.isclose(sum(weights), 1) and min(weights) >= 0
        assert abs(math.log2(row.perplexity) - plain_weights(rows[row.bucket])) < 1e-4
    assert fit_weights(judged.limit(0)).count() == 0


def test_shares_by_hand(spark):
    counts = spark.createDataFrame([("a", "b", "x", 3, 1), ("a", "b", "y", 1, 0), ("q", "c", "x", 0, 2)], "w1 string, w2 string, w3 string, r0 long, r1 long")
    got = sorted((r.bucket, r.f3, r.f2, r.f1, r.f0, r.n) for r in judged_shares(counts).collect())
    assert got == sorted([(3, 3 / 4, 3 / 4, 3 / 4, 0.5, 1), (0, 3 / 4, 3 / 4, 3 / 4, 0.5, 2),  # half 0 judges half 1
                          (1, 1.0, 1.0, 1.0, 0.5, 3), (1, 0.0, 0.0, 0.0, 0.5, 1)])  # half 1 judges half 0
