"""Passages of benchmark items in documents, against a plain search; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from heldout.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            of = words(item)
            windows = {tuple(of[i:i + 10]) for i in range(max(1, len(of) - 9))} if of else set()
            for i in range(len(own)):
                for size in {min(10, len(of))}:
                    if size and i + size <= len(own) and tuple(own[i:i + size]) in windows:
                        hit.update(range(i, i + size))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [decontamination.BLOCK_WINDOWS, 40])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(3)
    vocabulary = ["a", "b", "Straße", "ǅ", "x1", "42", "the", "The", "of", "𝄞", "ä", "Ä"]
    marks = [" ", ", ", "\n", "\x7f", "-", " _ ", " "]

    def text(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate((12, 30, 10, 9, 3, 1, 0, 25, 60))]
    items += [(1, items[7][1]), (20, items[7][1]), (21, None), (22, "zz zz zz zz zz zz zz zz zz zz zz"), (23, "?!")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)]
    for i, (_, item) in enumerate(items):
        docs += [(100 + i, text(5) + (item or "") + "|" + text(5)), (200 + i, (item or "")[len(item or "") // 3:].upper())]
    docs += [(300, None), (301, ""), (302, "zz " * 500), (302, "zz " * 500), (303, "zz " * 9), (304, items[1][1] * 400)]
    got = decontamination.contaminated_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, window string"))
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, got.select(names).collect()), key=str) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.contaminated, r.spans) for r in decontamination.contaminated_documents(docs, items).collect()] == [(2, False, [])]
    assert decontamination.contaminated_documents(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
