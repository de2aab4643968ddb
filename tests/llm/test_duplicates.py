"""Exact and near duplicates, and connected components."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heldout.llm import near_dedup
from heldout.llm.components import connected_components, written
from heldout.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from heldout.llm.near_dedup import _undecided, drop_near_duplicates, in_parts, near_duplicates

COLUMNS = "doc_id long, text string, digest string, row string"  # the last two clash with working names


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "d", None) for i, t in zip(ids, texts, strict=True)], COLUMNS)


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        key = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(key, []).append(i)
    return sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


def test_exact_groups_with_a_hot_text(spark):
    rng = random.Random(3)
    texts = [rng.choice(["Hot text"] * 5 + ["hot TEXT", "Ä", "ä", "", None, f"own {i}", "x" * 50_000]) for i in range(600)]
    docs = frame(spark, texts)
    got = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got)) == expected_groups(enumerate(texts))
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.keep_id for r in got})


def test_exact_duplicates_of_repeated_rows_and_no_rows(spark):
    docs = frame(spark, ["a", "a", "b"], [1, 1, 2])
    assert sorted((r.doc_id, r.group_size) for r in exact_duplicates(docs).collect()) == [(1, 2), (1, 2), (2, 1)]
    assert drop_exact_duplicates(docs).count() == 2
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_keep_documents_without_an_id(spark):
    docs = frame(spark, ["a", "A", "b", "c", *["hot"] * 40], [None, 1, None, 2, *[None] * 40])
    got = exact_duplicates(docs).filter("text_sha256 <> sha2('hot', 256)").select("doc_id", "keep_id", "group_size", "kept")
    assert set(map(tuple, got.collect())) == {(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True), (2, 2, 1, True)}
    assert exact_duplicates(docs).count() == 44
    assert sorted(r.text for r in drop_exact_duplicates(docs).collect()) == ["A", "b", "c", "hot"]


def expected_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "ONE", "one two"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(rng.randrange(1, 8)):
            copy = [w if rng.random() > 0.03 else f"v{rng.randrange(400)}" for w in base]
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    docs = frame(spark, texts)
    got = sorted(map(tuple, near_duplicates(docs, width=width).collect()))
    assert got == expected_components(enumerate(texts), width, 80)
    kept = drop_near_duplicates(docs, width=width)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, *_, stays in got if stays]


def test_near_duplicates_that_no_bucket_starts_with(spark):
    # The first 60 texts are in every bucket of the last 10 but share only 77 % with them; the last share 81 %.
    base = [f"w{i}" for i in range(170)]
    texts = [" ".join(base + [f"own{i}x{k}" for k in range(30 if i < 60 else 20)]) for i in range(70)]
    got = near_duplicates(frame(spark, texts), width=1).filter("NOT kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, 60) for i in range(61, 70)]


def test_pages_of_a_template_do_not_all_meet(spark):
    # 800 pages share 79 % of their words pair by pair; the last is a copy of the one before but for one word.
    base = [f"w{i}" for i in range(158)]
    texts = [" ".join(base + [f"own{i}x{k}" for k in range(21)]) for i in range(800)]
    texts.append(texts[-1].replace("own799x3", "other"))
    docs = frame(spark, texts).select(F.col("doc_id").alias("id"), "text")
    members = docs.select(F.lit(1).alias("key"), "id", F.lit(0).alias("b"))  # as if all were in one bucket
    groups = spark.createDataFrame([], "node long, component long")
    assert [tuple(r) for r in _undecided(members, groups, docs, 1, 80).collect()] == [(800, 799)]


def test_pairs_grow_with_a_large_group_not_with_its_square(spark, monkeypatch):
    # 600 versions of one text, of which any two share 81 % of their words; no bucket has joined any of them yet.
    base = [f"w{i}" for i in range(162)]
    docs = frame(spark, [" ".join(base + [f"own{i}x{k}" for k in range(19)]) for i in range(600)]).select(F.col("doc_id").alias("id"), "text")
    members = docs.select(F.lit(1).alias("key"), "id", F.lit(0).alias("b"))
    met = []

    def counted(links, name):
        out = written(links, name)
        met.extend([out.count()] if name == "undecided-pairs" else [])
        return out

    monkeypatch.setattr(near_dedup, "written", counted)
    links = _undecided(members, spark.createDataFrame([], "node long, component long"), docs, 1, 80)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == 599
    assert sum(met) < 100 * 600  # all pairs are 179,700


def test_long_batches_are_hashed_in_parts():
    batches = [pa.RecordBatch.from_pydict({"id": list(range(n))}) for n in (7, 0, 3)]
    parts = list(in_parts(iter(batches), 3))
    assert [b.num_rows for b in parts] == [3, 3, 1, 3]
    assert [i for b in parts for i in b.column(0).to_pylist()] == [*range(7), *range(3)]


def test_near_duplicates_without_rows(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).orderBy("node").collect()
    assert [tuple(r) for r in got] == ([(i, 1) for i in range(2, 21)] + [(i, 100) for i in range(101, 140)] + [(300, 200)])
    assert connected_components(spark.createDataFrame([], "a long, b long").filter(F.lit(True))).count() == 0
