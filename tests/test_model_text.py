"""Model text files: Java double text, no quoting, global order across files."""

import glob
import os

import pytest

from heldout.sources.counts_store import load_counts, save_counts
from heldout.sources.model_text import bad_model_lines, read_back_lines, scan_model_tsv, write_model_text

MODEL = [
    ("a", "b", "c", 2.3297578869200184e-06), ("a", "b", "d", 0.0), ("a", "b", "e", 0.001),
    ('a', '"b', "c", 5.0e-4), ("z", "y", "x", 1.0), ("a", "b", "f", 0.25),
]


def model_df(spark):
    return spark.createDataFrame(MODEL, "w1 string, w2 string, w3 string, p double")


def read_files_in_name_order(folder):
    lines = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_single_file_order_and_format(spark, scratch):
    path = os.path.join(scratch, "model")
    write_model_text(model_df(spark).repartition(3), path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    assert read_files_in_name_order(path) == [
        'a "b c\t5.0E-4',
        "a b f\t0.25", "a b e\t0.001", "a b c\t2.3297578869200184E-6", "a b d\t0.0",
        "z y x\t1.0",
    ]


def test_part_files_concatenate_in_order(spark, scratch):
    rows = [(f"w{i % 97:03d}", f"v{i % 13:02d}", f"u{i:05d}", (i % 11) / 10) for i in range(4000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    path = os.path.join(scratch, "parts")
    write_model_text(df, path, single_file=False)
    assert len(glob.glob(os.path.join(path, "part-*"))) > 1
    lines = read_files_in_name_order(path)
    expected = sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2]))
    assert [line.split("\t")[0] for line in lines] == [f"{a} {b} {c}" for a, b, c, _ in expected]
    back = {r["line_no"]: r["value"] for r in read_back_lines(spark, path).collect()}
    assert [back[i + 1] for i in range(len(lines))] == lines


def test_scan_tolerates_suffix_and_rejects_bad_values(spark):
    # Made-up model lines covering the readable and unreadable shapes.
    values = ["a b c 1\t2.5E-7", "a b c\t0.0", "a b c\t-1.0", "a b c 0.5", "a b\t0.1",
              "a b c\t", "a b c\tNaN", "a b c\t1,5E-7", "a b c\ttext", "a b c\t1e999"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    rows = {r["line_id"]: (r["w1"], r["w2"], r["w3"], r["p"]) for r in scan_model_tsv(lines).collect()}
    assert rows == {0: ("a", "b", "c", 2.5e-7), 1: ("a", "b", "c", 0.0), 2: ("a", "b", "c", -1.0)}
    reasons = {r["line_id"]: r["reason"] for r in bad_model_lines(lines).collect()}
    assert reasons == {2: "out_of_range", 3: "no_tab", 4: "too_few_words", 5: "bad_p", 6: "bad_p",
                       7: "bad_p", 8: "bad_p", 9: "bad_p"}


def test_counts_roundtrip_is_exact_and_refuses_existing_folder(spark, scratch):
    # Made-up words with an empty word, combining marks and a right-to-left mark.
    rows = [("he", "", "בְ", "x‏", 1, 2, 3), ("en", "a" * 5000, "é", "z", 0, 4, 4)]
    counts = spark.createDataFrame(rows, "corpus string, w1 string, w2 string, w3 string, r0 long, r1 long, r long")
    path = os.path.join(scratch, "counts")
    save_counts(counts, path)
    assert sorted(tuple(r) for r in load_counts(spark, path).collect()) == sorted(rows)
    with pytest.raises(Exception):
        save_counts(counts, path)


@pytest.mark.parametrize("single_file", [True, False])
def test_grouped_files_keep_order(spark, scratch, single_file):
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice(["he", "en"]), f"a{rnd.randint(0, 99):02d}", f"b{rnd.randint(0, 4)}", f"c{i:05d}",
             rnd.randint(0, 9) / 10) for i in range(20000)]
    df = spark.createDataFrame(rows, "corpus string, w1 string, w2 string, w3 string, p double").repartition(7)
    path = os.path.join(scratch, "grouped")
    write_model_text(df, path, single_file=single_file, by=("corpus",))
    for corpus in ("he", "en"):
        folder = os.path.join(path, f"corpus={corpus}")
        files = glob.glob(os.path.join(folder, "part-*"))
        assert (len(files) == 1) if single_file else (len(files) > 1)
        expected = sorted((r for r in rows if r[0] == corpus), key=lambda r: (r[1], r[2], -r[4], r[3]))
        got = [line.split("\t")[0] for line in read_files_in_name_order(folder)]
        assert got == [f"{a} {b} {c}" for _, a, b, c, _ in expected]


def java_text(x: float) -> str:
    """Java's double text with the shortest round-trip digits, written out in Python."""
    from decimal import Decimal
    if x == 0.0:
        return "0.0"
    d = Decimal(repr(x))
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        whole, _, frac = format(d.copy_abs(), "f").partition(".")
        return f"{sign}{whole}.{frac.rstrip('0') or '0'}"
    t = d.as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{len(t.digits) + t.exponent - 1}"


def test_probability_text_is_shortest_java_form(spark):
    import random
    from heldout.functions.columns import java_double_text
    rnd = random.Random(11)
    values = [rnd.random() * 10 ** -rnd.randint(0, 12) for _ in range(20000)]
    values += [k / (47577291 * m) for k in range(1, 60) for m in range(1, 60)] + [0.0, 1.0, 0.001, 1e-3 - 1e-19]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    for row in df.select("p", java_double_text("p").alias("s")).collect():
        assert row["s"] == java_text(row["p"]), row


def test_written_model_reads_back(spark, scratch):
    from heldout.sources.model_text import read_model_text
    path = os.path.join(scratch, "again")
    write_model_text(model_df(spark), path, single_file=True)
    back = sorted((r["w1"], r["w2"], r["w3"], r["p"]) for r in read_model_text(spark, path).collect())
    assert back == sorted(MODEL)
