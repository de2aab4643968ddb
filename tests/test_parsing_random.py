"""Randomised lines (made up for the test) parsed by Spark and by the SQL statement of the rules."""

import os
import random

import duckdb

import frames
from heldout.operators.records import bad_line_reasons, parse_records
from heldout.plans.reference_sql import PARSE_RECORDS_SQL, QUARANTINE_BAD_LINES_SQL

PIECES = ["a", "b", "the", "", " ", "  ", "\t", "\r", "x y", "אב", "12", "+7", "-3", "1e3", "0x1f",
          " 5", "5 ", "007", "9223372036854775807", "9223372036854775808", "٣", "12.0", "many"]


def random_line(rnd):
    words = " ".join(rnd.choice(PIECES[:10]) for _ in range(rnd.randint(0, 5)))
    fields = [words] + [rnd.choice(PIECES) for _ in range(rnd.randint(0, 5))]
    line = "\t".join(fields)
    if rnd.random() < 0.2:
        line += "\t" * rnd.randint(1, 3)
    return line


def test_random_lines_parse_like_the_rules(spark, scratch):
    rnd = random.Random(20240611)
    rows = [(i, f"corpus/{rnd.choice(['he', 'en'])}/3gram-000-0{i % 3}.seq", random_line(rnd)) for i in range(3000)]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, value string")
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    lines.toPandas().to_parquet(os.path.join(folder, "ngram_lines.parquet"))
    con_dir = folder
    # The statement reads only ngram_lines; the other views get placeholder files.
    for t in frames.TABLES:
        if t != "ngram_lines":
            duckdb.sql(f"COPY (SELECT 1 AS x) TO '{con_dir}/{t}.parquet' (FORMAT parquet)")
    for sql, df in ((PARSE_RECORDS_SQL, parse_records(lines)), (QUARANTINE_BAD_LINES_SQL, bad_line_reasons(lines))):
        got = [tuple(r) for r in df.collect()]
        want = frames.duckdb_rows(con_dir, sql, df.columns)
        assert frames.diff(got, want) == ""
    reasons = {r["reason"] for r in bad_line_reasons(lines).collect()}
    assert reasons == {"too_few_fields", "too_few_words", "bad_count"}
    parsed = parse_records(lines)
    assert parsed.where("well_formed AND occurrences IS NOT NULL").count() > 100


MODEL_PIECES = ["a", "b", "c", "1", "", "2.5E-7", "0.0", "-1.0", "NaN", "1,5E-7", "text", "1e999",
                "0.001", "5.", ".5", "+0.1", "1E+3", "3e-5", "  ", "Infinity"]


def test_random_model_lines_parse_like_the_rules(spark, scratch):
    from heldout.plans.reference_sql import QUARANTINE_BAD_MODEL_LINES_SQL, SCAN_MODEL_TSV_SQL
    from heldout.sources.model_text import bad_model_lines, scan_model_tsv
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        words = " ".join(rnd.choice(MODEL_PIECES[:5]) for _ in range(rnd.randint(1, 5)))
        value = words + "".join("\t" + rnd.choice(MODEL_PIECES) for _ in range(rnd.randint(0, 2)))
        rows.append((i, value))
    lines = spark.createDataFrame(rows, "line_id long, value string")
    folder = os.path.join(scratch, "model")
    os.makedirs(folder)
    lines.toPandas().to_parquet(os.path.join(folder, "model_lines.parquet"))
    # The statements read only model_lines; the other views get placeholder files.
    for t in frames.TABLES:
        if t != "model_lines":
            duckdb.sql(f"COPY (SELECT 1 AS x) TO '{folder}/{t}.parquet' (FORMAT parquet)")
    for sql, df in ((SCAN_MODEL_TSV_SQL, scan_model_tsv(lines)),
                    (QUARANTINE_BAD_MODEL_LINES_SQL, bad_model_lines(lines))):
        got = [tuple(r) for r in df.collect()]
        want = frames.duckdb_rows(folder, sql, df.columns)
        assert frames.diff(got, want) == ""
    assert {r["reason"] for r in bad_model_lines(lines).collect()} == {
        "no_tab", "too_few_words", "bad_p", "out_of_range"}
