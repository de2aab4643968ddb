"""Deleted estimation on a hand-computed example (N = 22, 12 held-out pairs)."""

from fractions import Fraction
from heldout.operators.estimation import (
    class_statistics,
    class_table,
    corpus_size,
    deleted_estimate,
    estimate,
    held_out_pairs,
)
from heldout.operators.ordering import rank_continuations

COUNTS = [
    ("a", "b", "e", 2, 1), ("a", "b", "c", 1, 1), ("a", "b", "f", 0, 2), ("a", "b", "d", 1, 0),
    ("a", "c", "d", 3, 2), ("b", "c", "d", 0, 1), ("b", "c", "e", 4, 0), ("c", "d", "e", 3, 1),
]
EXPECTED = {  # trigram: (r, p, rank)
    ("a", "b", "e"): (3, Fraction(3, 44), 1), ("a", "b", "c"): (2, Fraction(2, 33), 2),
    ("a", "b", "f"): (2, Fraction(2, 33), 3), ("a", "b", "d"): (1, Fraction(7, 132), 4),
    ("a", "c", "d"): (5, 0, 1), ("b", "c", "d"): (1, Fraction(7, 132), 1),
    ("b", "c", "e"): (4, 0, 2), ("c", "d", "e"): (4, 0, 1),
}


def counts_df(spark):
    rows = [(w1, w2, w3, r0, r1, r0 + r1) for w1, w2, w3, r0, r1 in COUNTS]
    return spark.createDataFrame(rows, "w1 string, w2 string, w3 string, r0 long, r1 long, r long")


def test_classes(spark):
    classes = {r["r"]: (r["n0"], r["n1"], r["t0"], r["t1"])
               for r in class_statistics(held_out_pairs(counts_df(spark), ()), ()).collect()}
    assert classes == {1: (2, 4, 1, 6), 2: (1, 2, 1, 3), 3: (2, 0, 3, 0), 4: (1, 0, 0, 0)}
    assert corpus_size(counts_df(spark), ()).first()["n"] == 22
    table = {r["r"]: r["p"] for r in class_table(
        class_statistics(held_out_pairs(counts_df(spark), ()), ()), corpus_size(counts_df(spark), ()), ()).collect()}
    assert table[1] == float(Fraction(7, 132)) and table[4] == 0.0


def test_model_and_ranks(spark):
    model = rank_continuations(estimate(counts_df(spark), ()), ())
    got = {(r["w1"], r["w2"], r["w3"]): (r["r"], r["p"], r["rank"]) for r in model.collect()}
    assert got.keys() == EXPECTED.keys()
    for key, (r, p, rank) in EXPECTED.items():
        assert got[key] == (r, float(p), rank), key


def test_fixed_corpus_size_scales_p(spark):
    fixed = {(r["w1"], r["w2"], r["w3"]): r["p"] for r in estimate(counts_df(spark), (), n=44).collect()}
    assert fixed[("a", "b", "e")] == float(Fraction(3, 88))


def test_no_overflow_with_huge_n(spark):
    classes = spark.createDataFrame([(1, 2**40, 2**40, 3, 4)], "r long, n0 long, n1 long, t0 long, t1 long")
    p = deleted_estimate(classes, None, (), n=2**40).first()["p"]
    assert p == 7 / (float(2**40) * float(2**41))


def test_swapping_halves_changes_nothing(spark):
    counts = counts_df(spark)
    swapped = counts.selectExpr("w1", "w2", "w3", "r1 AS r0", "r0 AS r1", "r")
    a = sorted(tuple(r) for r in estimate(counts, ()).collect())
    b = sorted(tuple(r) for r in estimate(swapped, ()).collect())
    assert a == b


def test_empty_input_gives_empty_model(spark):
    empty = counts_df(spark).limit(0)
    assert rank_continuations(estimate(empty, ()), ()).count() == 0
