"""The range-sort ranker against a brute-force ranking, with a hot prefix and null groups."""

import random

from pyspark.sql import functions as F

from heldout.operators.ordering import number_in_order, asc, desc, rank_continuations


def brute_force(rows):
    """Python ranking: group g (None first), w1, w2 ascending, p descending, w3 ascending."""
    def key(r):
        g, w1, w2, w3, p = r
        return (g is not None, g or "", w1, w2, -p, w3)
    ordered = sorted(rows, key=key)
    ranks, positions = {}, {}
    last_prefix, last_group, rank, pos = None, object(), 0, 0
    for r in ordered:
        g, w1, w2, w3, p = r
        pos = pos + 1 if g == last_group else 1
        rank = rank + 1 if (g, w1, w2) == last_prefix else 1
        last_prefix, last_group = (g, w1, w2), g
        ranks[(g, w1, w2, w3)] = rank
        positions[(g, w1, w2, w3)] = pos
    return ranks, positions


def test_ranks_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):  # one prefix holds most rows and spans every partition
        rows.append(("x", "hot", "pre", f"w{i:05d}", float(rnd.randint(0, 50)) / 1000))
    for i in range(3000):
        g = rnd.choice([None, "x", "y"])
        rows.append((g, f"a{rnd.randint(0, 40)}", f"b{rnd.randint(0, 5)}", f"c{i:05d}", float(rnd.randint(0, 5)) / 7))
    df = spark.createDataFrame(rows, "g string, w1 string, w2 string, w3 string, p double").repartition(13)
    out = rank_continuations(df, ("g",), position="position")
    got = {(r["g"], r["w1"], r["w2"], r["w3"]): (r["rank"], r["position"]) for r in out.collect()}
    ranks, positions = brute_force(rows)
    assert len(got) == len(rows)
    for k in ranks:
        assert got[k] == (ranks[k], positions[k]), k
    # Ranks alone: by the range sort (forced) and by the window (small groups).
    for window_rows in (0, 10**6):
        only = rank_continuations(df, ("g",), window_group_rows=window_rows)
        got = {(r["g"], r["w1"], r["w2"], r["w3"]): r["rank"] for r in only.collect()}
        assert got == ranks


def test_whole_order_position(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).cast("string").alias("a"), F.col("id").alias("b"))
    out = number_in_order(df, [asc("a"), desc("b")], {"rank": ["a"]}, {"pos": []})
    rows = sorted(out.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, 5001))
    expected = sorted(((str(i % 7), i) for i in range(5000)), key=lambda t: (t[0], -t[1]))
    assert [(r["a"], r["b"]) for r in rows] == expected


def test_utf16_order_puts_private_use_after_supplementary(spark):
    rows = [("k", "k", "", 0.5), ("k", "k", "\U00010000", 0.5), ("k", "k", "a", 0.5)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    for window_rows in (0, 10**6):
        code_point = {r["w3"]: r["rank"] for r in rank_continuations(df, window_group_rows=window_rows).collect()}
        utf16 = {r["w3"]: r["rank"]
                 for r in rank_continuations(df, utf16=True, window_group_rows=window_rows).collect()}
        assert code_point == {"a": 1, "": 2, "\U00010000": 3}
        assert utf16 == {"a": 1, "\U00010000": 2, "": 3}


def test_continuations_on_both_paths(spark):
    rows = [("hot", "p", f"w{i:04d}", (i % 7) / 10) for i in range(3000)]
    rows += [(f"a{i % 50}", "q", f"v{i:04d}", (i % 3) / 10) for i in range(2000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double").repartition(9)
    sizes = {}
    for w1, w2, _, _ in rows:
        sizes[(w1, w2)] = sizes.get((w1, w2), 0) + 1
    for window_rows in (0, 10**6):
        out = rank_continuations(df, window_group_rows=window_rows, continuations="n").collect()
        assert len(out) == len(rows)
        assert all(r["n"] == sizes[(r["w1"], r["w2"])] for r in out)
        assert max(r["rank"] for r in out if r["w1"] == "hot") == 3000
