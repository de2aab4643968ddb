"""The likeliest phrases against a search through all possible ones."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from heldout.operators.phrases import complete_phrases, likeliest_phrases
from heldout.operators.smoothing import kneser_ney

COUNTS = "corpus string, w1 string, w2 string, w3 string, r long"
REQUESTS = "request_id long, w1 string, w2 string, k int, asked_at string"


def sparse_counts(seed: int) -> list[tuple]:
    """Few trigrams over nine words: many pairs start a trigram but end none, or the other way round."""
    rng = random.Random(seed)
    counted = Counter(tuple(rng.choice("abcdefghi"[:rng.randint(1, 9)]) for _ in range(3)) for _ in range(70))
    return [("c", *t, r) for t, r in counted.items()]


@pytest.fixture(scope="module")
def model(spark):
    other = [(None, "a", "b", "z", 1), (None, "a", "b", "y", 3), (None, "z", "y", "a", 1), ("one", "a", "b", "b", 2)]
    return kneser_ney(spark.createDataFrame(sparse_counts(3) + other, COUNTS))


class PlainModel:
    """Probabilities of single words, looked up as the model's description says."""

    def __init__(self, model):
        tables = {name: table.collect() for name, table in vars(model).items()}
        self.seen = {(r.corpus, r.w1, r.w2, r.w3): r.p for r in tables["trigrams"]}
        self.backoff = {(r.corpus, r.w1, r.w2): r.backoff for r in tables["trigrams"]}
        self.lower = {(r.corpus, r.w2, r.w3): r.lower_p for r in tables["pairs"]}
        self.spare = {(r.corpus, r.w2): r.spare for r in tables["middles"]}
        self.words = defaultdict(dict)
        for r in tables["words"]:
            self.words[r.corpus][r.w3] = r.word_p

    def p(self, corpus, u, v, w) -> float:
        if (corpus, u, v, w) in self.seen:
            return self.seen[corpus, u, v, w]
        lower = self.lower.get((corpus, v, w), self.spare.get((corpus, v), 1.0) * self.words[corpus][w])
        return self.backoff.get((corpus, u, v), 1.0) * lower

    def phrase_p(self, corpus, u, v, phrase) -> float:
        text = [u, v, *phrase]
        return math.prod(self.p(corpus, *text[i:i + 3]) for i in range(len(phrase)))


@pytest.mark.parametrize("length", [1, 3])
def test_equals_a_search_through_all_phrases(model, length):
    plain, got = PlainModel(model), defaultdict(list)
    for r in likeliest_phrases(model, model.trigrams.select("w1", "w2"), length).collect():
        got[r.corpus, r.w1, r.w2].append((r.rank, tuple(r.phrase), r.p))
    assert set(got) == set(plain.backoff) and len(got) > 25
    for prefix, rows in got.items():
        rows.sort()
        every = sorted((plain.phrase_p(*prefix, x) for x in product(plain.words[prefix[0]], repeat=length)), reverse=True)
        assert [rank for rank, _, _ in rows] == list(range(1, min(5, len(every)) + 1))
        assert len({phrase for _, phrase, _ in rows}) == len(rows)
        for (_, phrase, p), best in zip(rows, every, strict=False):
            assert math.isclose(p, best, rel_tol=1e-9, abs_tol=1e-15) and math.isclose(p, plain.phrase_p(*prefix, phrase), rel_tol=1e-9, abs_tol=1e-15)


def test_requests(spark, model):
    rows = [(1, "a", "b", 2, "x"), (1, "a", "b", 2, "x"), (2, "a", "b", None, "x"), (3, "a", "b", 50, "x"), (4, "a", "b", 0, "x"),
            (5, "a", None, 3, "x"), (6, "A", "b", 3, "x"), (7, "z", "y", 1, None)]
    answers = complete_phrases(model, spark.createDataFrame(rows, REQUESTS)).collect()
    per_request = Counter((r.request_id, r.corpus) for r in answers)
    known = {r.corpus for r in model.trigrams.where("w1 = 'a' AND w2 = 'b'").collect()}
    assert {None, "one"} <= known
    # The corpus "one" knows a single word, so it has a single phrase.
    assert per_request == {(i, c): 1 if c == "one" else n for c in known for i, n in ((1, 2), (2, 5), (3, 5))} | {(7, None): 1}
    assert complete_phrases(model, spark.createDataFrame([], REQUESTS)).count() == 0
