"""Reports whose results are approximate or free-form, checked against exact counts."""

import duckdb

import frames
from heldout.plans import queries
from heldout.plans.reference_sql import FILTER_STOPWORDS_SQL


def exact(small_dir, select):
    con = duckdb.connect()
    for t in frames.TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW kept_rows AS {FILTER_STOPWORDS_SQL}")
    return con.sql(select).fetchall()


def test_random_split_keeps_counts(spark, small_dir):
    coin = queries.trigram_model_random_split(spark, small_dir)
    fixed = queries.trigram_model_query(spark, small_dir)
    a = sorted((r["corpus"], r["w1"], r["w2"], r["w3"], r["r"]) for r in coin.collect())
    b = sorted((r["corpus"], r["w1"], r["w2"], r["w3"], r["r"]) for r in fixed.collect())
    assert a == b


def test_exported_parts_number_lines_in_model_order(spark, small_dir):
    from heldout.plans.reference_sql import ORDER_MODEL_SQL
    got = [tuple(r) for r in queries.export_ordered_model_parts(spark, small_dir).collect()]
    want = frames.duckdb_rows(small_dir, f"SELECT corpus, w1, w2, w3, p, position AS line_no FROM ({ORDER_MODEL_SQL})",
                              ["corpus", "w1", "w2", "w3", "p", "line_no"])
    assert frames.diff(got, want) == ""


def test_single_model_file_lines(spark, small_dir):
    from heldout.plans.reference_sql import ESTIMATE_PROBABILITIES_JOB_SQL
    got = [tuple(r) for r in queries.sink_model_tsv(spark, small_dir).select("line_no", "w1", "w2", "w3", "p").collect()]
    want = frames.duckdb_rows(small_dir, f"""
        SELECT row_number() OVER (ORDER BY w1, w2, p DESC, w3) AS line_no, w1, w2, w3, p
        FROM ({ESTIMATE_PROBABILITIES_JOB_SQL})""", ["line_no", "w1", "w2", "w3", "p"])
    assert frames.diff(got, want) == ""
