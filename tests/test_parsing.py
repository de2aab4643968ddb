"""Parsing rules for raw n-gram lines, on lines built here (made up for the test)."""

from pyspark.sql import functions as F

from heldout.operators.records import bad_line_reasons, parse_records
from heldout.plans.model import count_trigrams, kept_records, split_records

SOURCE = "corpus/xx/3gram-000-00.seq"
LINES = [
    (1, "a b c\t1999\t3\t2\t1"),
    (2, "a b c\t2000\t4"),
    (3, "a b c d\t2001\t5\t1\t1"),
    (4, "אב בית דין\t1999\t7\t1\t1"),
    (5, "a  b\t1999\t2\t1\t1"),
    (6, "The b c\t1999\t1\t1\t1"),
    (7, "x y z\t1999\t0\t0\t0"),
    (8, "a the c\t1999\t9\t1\t1"),
    (9, "a the c\t1999\tmany"),
    (10, "a b\t1999\t3\t1\t1"),
    (11, "a b \t1999\t3\t1\t1"),
    (12, "a b c\t1999\t"),
    (13, "\t\t"),
    (14, "a b c\t1999\tmany"),
    (15, "a b c\t1999\t 12\r"),
    (16, "a b c\t1999\t+7\t1\t1"),
    (17, "a b c\t1999\t1e3\t1\t1"),
    (18, "a b c\t1999\t-3\t1\t1"),
    (19, "a b c\t1999\t9223372036854775808\t1\t1"),
    (20, "a b c\t1999\t٣\t1\t1"),
    (21, ""),
    (22, " a b\t1999\t1"),
]


def lines_df(spark):
    return spark.createDataFrame([(i, SOURCE, v) for i, v in LINES], "line_id long, source_file string, value string")


def test_parse_outcomes(spark):
    rows = {r["line_id"]: r for r in parse_records(lines_df(spark)).collect()}
    assert (rows[1]["w1"], rows[1]["w2"], rows[1]["w3"], rows[1]["occurrences"]) == ("a", "b", "c", 3)
    assert rows[2]["occurrences"] == 4 and rows[2]["year"] == "2000"
    assert (rows[3]["w3"], rows[3]["occurrences"]) == ("c", 5)
    assert (rows[4]["w1"], rows[4]["occurrences"]) == ("אב", 7)
    assert (rows[5]["w1"], rows[5]["w2"], rows[5]["w3"]) == ("a", "", "b")
    assert rows[6]["w1"] == "The"
    assert rows[7]["occurrences"] == 0
    assert rows[9]["well_formed"] and rows[9]["occurrences"] is None
    for bad in (10, 11, 12, 13, 21):
        assert not rows[bad]["well_formed"] and rows[bad]["w1"] is None
    assert rows[14]["occurrences"] is None
    assert rows[15]["occurrences"] == 12
    assert rows[16]["occurrences"] == 7
    for bad_count in (17, 18, 19, 20):
        assert rows[bad_count]["well_formed"] and rows[bad_count]["occurrences"] is None
    assert (rows[22]["w1"], rows[22]["w2"], rows[22]["w3"]) == ("", "a", "b")
    assert all(r["corpus"] == "xx" for r in rows.values())


def test_quarantine_reasons(spark):
    reasons = {r["line_id"]: r["reason"] for r in bad_line_reasons(lines_df(spark)).collect()}
    assert reasons == {
        9: "bad_count", 10: "too_few_words", 11: "too_few_words", 12: "too_few_fields",
        13: "too_few_fields", 14: "bad_count", 17: "bad_count", 18: "bad_count",
        19: "bad_count", 20: "bad_count", 21: "too_few_fields",
    }


def test_stop_filter_is_exact(spark):
    stops = spark.createDataFrame([("the", "xx"), ("the", "xx"), ("", "xx"), ("c ", "xx")], "word string, corpus string")
    kept = {r["line_id"] for r in kept_records(lines_df(spark), stops).collect()}
    assert 8 not in kept and 9 not in kept          # stop word in the middle
    assert 5 not in kept and 22 not in kept         # the blank entry matches empty words
    assert {1, 2, 3, 4, 6, 7} <= kept               # padded entry 'c ' matches nothing; case matters


def test_split_is_repeatable_and_matches_example(spark):
    df = spark.createDataFrame([(1, "a", "b", "c", "2000", 1)],
                               "line_id long, w1 string, w2 string, w3 string, year string, occurrences long")
    from heldout.operators.records import split_corpus
    assert split_corpus(df).first()["section"] == 0  # MD5 prefix 2181637686 is even


def test_counts_skip_bad_and_zero(spark):
    counts = count_trigrams(split_records(lines_df(spark), ["the"]))
    rows = {(r["w1"], r["w2"], r["w3"]): r["r"] for r in counts.collect()}
    assert rows[("a", "b", "c")] == 3 + 4 + 5 + 12 + 7
    assert ("x", "y", "z") not in rows


def test_strict_counting_fails_on_kept_bad_count(spark):
    import pytest
    from heldout.plans.jobs import count_trigrams_strict
    with pytest.raises(Exception):
        count_trigrams_strict(lines_df(spark), ["the"]).collect()
    harmless = lines_df(spark).where(F.col("line_id").isin(1, 9))
    assert count_trigrams_strict(harmless, ["the"]).count() == 1


def test_stop_flag_agrees_with_filter(spark):
    from heldout.operators.records import filter_malformed, mark_stopwords
    stops = spark.createDataFrame([("the", "xx"), ("the", "xx"), ("", "xx")], "word string, corpus string")
    records = filter_malformed(parse_records(lines_df(spark)))
    flagged = {r["line_id"]: r["has_stop_word"] for r in mark_stopwords(records, stops).collect()}
    kept = {r["line_id"] for r in kept_records(lines_df(spark), stops).collect()}
    assert len(flagged) == records.count()
    assert {i for i, hit in flagged.items() if not hit} == kept
