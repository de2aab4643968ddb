"""Prefix tries and repairs of conversations against plain versions; all turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

from heldout.llm.prefix_trie import prefix_trie
from heldout.llm.turn_repair import repair_reports, repair_turns

TURNS = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns(seed: int, conversations: int, texts: tuple) -> list[tuple]:
    rng = random.Random(seed)
    return [(c, None if rng.random() < 0.05 else t, rng.choice(("user", "assistant", "user", "assistant", "system", "", None)), rng.choice(texts), "x")
            for c in range(conversations) for t in range(rng.randint(1, 6))]


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Each conversation's roles and texts; the rows tested here have no two different turns at one number."""
    out = defaultdict(list)
    for c, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        out[c].append((role or "", text or ""))
    return out


def plain_trie(conversations: dict[int, list]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = {n: [m for m in members if m[:-1] == n and m] for n in members}

    def below(node):
        return [node, *(m for child in children[node] for m in below(child))]

    out = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                 sum(not children[m] for m in below(node)),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(node) if m), sha256(ends.encode()).hexdigest()))
    return out


def one_turn_a_number(rows: list[tuple]) -> list[tuple]:
    return list({(r[0], r[1]): r for r in rows}.values())


def test_trie_equals_a_plain_one(spark):
    rows = one_turn_a_number(made_up_turns(1, 150, ("Yes.", "No.", "", None, "Ω 𝄞!")))
    rows += [(c, t, "user", "same", "x") for c in range(1000, 1040) for t in range(7)]  # copies
    lone = [(2000, t, "user", f"turn {t}", "x") for t in range(30)]
    ids = spark.createDataFrame([(5000,), (5001,), (3,)], "conv_id long")  # two of them without turns
    got = prefix_trie(spark.createDataFrame(rows + lone + [(None, 0, "user", "lost", "x")], TURNS), ids)
    want = plain_trie(in_order(rows + lone) | {5000: [], 5001: []})
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.select(names).collect()), key=str) == sorted(want, key=str)


def test_trie_of_a_single_conversation_and_of_none(spark):
    one = prefix_trie(spark.createDataFrame([(7, 0, "user", "Hi.", "x"), (7, 0, "user", "Hi.", "x")], TURNS))
    assert sorted((r.depth, r.parent_conv_id, r.n_leaves) for r in one.collect()) == [(0, None, 1), (1, 7, 1), (2, 7, 1)]
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def fits(roles: list[str]) -> bool:
    initials = "".join(r[:1] or "-" for r in roles)
    rest = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The best of all edits with at most two insertions."""
    faults = faults_of(turns)
    choices = [[("D", None, 2)] if f in ("blank", "duplicate") else
               [("D", None, 2)] + [(e, r, c + 5 * (f == "truncated")) for e, r, c in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1))]
               for (role, _), f in zip(turns, faults, strict=True)]
    best = None
    for edits in product(*choices):
        steps = [(e, r, c, t) for (e, r, c), (_, t) in zip(edits, turns, strict=True)]
        inserts = [("I", r, 5, "") for r in ("user", "assistant")]
        places = range(len(steps) + 1)
        plans = [steps] + [[*steps[:i], a, *steps[i:]] for i in places for a in inserts]
        plans += [[*steps[:i], a, *steps[i:j], b, *steps[j:]] for i in places for j in places if j >= i for a in inserts for b in inserts]
        for plan in plans:
            kept = [(r, t) for _, r, _, t in plan if r is not None]
            if fits([r for r, _ in kept]):
                found = (sum(c for _, _, c, _ in plan), "".join(e for e, *_ in plan), "\n".join(f"{r}:{t}" for r, t in kept))
                best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_cheapest(spark):
    rows = one_turn_a_number(made_up_turns(2, 120, ("Yes.", "No!", "cut", " \t", "", None, "Why?\n", "so be it.", "half a")))
    got = {r.conv_id: r for r in repair_reports(repair_turns(spark.createDataFrame(rows, TURNS))).collect()}
    for c, turns in in_order(rows).items():
        cost, audit, text = cheapest_repair(turns)
        faults = faults_of(turns)
        initials = [r[:1] for r, _ in turns]
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, sha256(text.encode()).hexdigest()), turns
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = {t for i, t, *_ in rows if i == c and t is not None}
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_conversation_is_repaired_in_pieces(spark):
    turns = [("user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(5000)]
    turns[777] = ("user", "Turn 777.")  # one wrong role
    del turns[3000]  # one lost turn
    rows = [(1, t, role, text, "x") for t, (role, text) in enumerate(turns)] + [(1, -1, "system", " ", "x")] * 300
    edits = repair_turns(spark.createDataFrame(rows, TURNS)).filter("edit <> 'K'").collect()
    assert [(e.edit, e.turn) for e in edits] == [("D", -1)] * 300 + [("R", 777), ("D", 2999)]  # of two equal deletions, the first
    assert repair_turns(spark.createDataFrame([(None, 0, "user", "Hi.", "x")], TURNS)).count() == 0
