"""What the reports return, stated as SQL for DuckDB over the same tables.

Each constant is a complete query over views named like the tables
(``ngram_lines``, ``stop_words``, ``saved_counts``, ``model_lines``,
``prefix_requests``, ``documents``).  They restate the rules independently of
the Spark code and serve as its test: the Spark result must equal the SQL
result row for row (doubles within rounding).
"""

from __future__ import annotations

# Raw lines -> parsed records: Java-style splitting, strict counts.
_PARSED = r"""
parts AS (
    SELECT line_id, source_file, value,
           string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
    FROM ngram_lines
),
toks AS (
    SELECT *, string_split(rtrim(f[1], ' '), ' ') AS t,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
    FROM parts
),
parsed AS (
    SELECT line_id,
           NULLIF(regexp_extract(source_file, 'corpus/([^/]+)', 1), '') AS corpus,
           CASE WHEN len(f) >= 3 AND len(t) >= 3 THEN t[1] END AS w1,
           CASE WHEN len(f) >= 3 AND len(t) >= 3 THEN t[2] END AS w2,
           CASE WHEN len(f) >= 3 AND len(t) >= 3 THEN t[3] END AS w3,
           CASE WHEN len(f) >= 3 AND len(t) >= 3 THEN f[2] END AS year,
           CASE WHEN len(f) >= 3 AND len(t) >= 3 AND regexp_full_match(c, '\+?[0-9]+')
                THEN TRY_CAST(ltrim(c, '+') AS BIGINT) END AS occurrences,
           (len(f) >= 3 AND len(t) >= 3) AS well_formed
    FROM toks
),
wellformed AS (
    SELECT line_id, corpus, w1, w2, w3, year, occurrences FROM parsed WHERE well_formed
),
kept AS (
    SELECT * FROM wellformed r
    WHERE NOT EXISTS (SELECT 1 FROM stop_words s
                      WHERE s.corpus = r.corpus AND s.word IN (r.w1, r.w2, r.w3))
),
split AS (
    SELECT *, CAST((('0x' || substr(md5('42|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS INTEGER) AS section
    FROM kept
)"""

_COUNTS = _PARSED + r""",
halves AS (
    SELECT corpus, w1, w2, w3,
           CAST(sum(CASE WHEN section = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
           CAST(sum(CASE WHEN section = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
    FROM split WHERE occurrences IS NOT NULL
    GROUP BY corpus, w1, w2, w3
),
counts AS (SELECT *, r0 + r1 AS r FROM halves WHERE r0 + r1 > 0),
sizes AS (SELECT corpus, CAST(sum(r) AS BIGINT) AS n, count(*) AS trigrams FROM counts GROUP BY corpus),
pairs AS (
    SELECT corpus, 0 AS section, r0 AS r, r1 AS other FROM counts WHERE r0 > 0
    UNION ALL
    SELECT corpus, 1 AS section, r1 AS r, r0 AS other FROM counts WHERE r1 > 0
),
classes AS (
    SELECT corpus, r,
           count(*) FILTER (WHERE section = 0) AS n0,
           count(*) FILTER (WHERE section = 1) AS n1,
           CAST(coalesce(sum(other) FILTER (WHERE section = 0), 0) AS BIGINT) AS t0,
           CAST(coalesce(sum(other) FILTER (WHERE section = 1), 0) AS BIGINT) AS t1
    FROM pairs GROUP BY corpus, r
),
class_probs AS (
    SELECT c.*, s.n,
           CASE WHEN t0 + t1 = 0 THEN 0.0
                ELSE CAST(t0 + t1 AS DOUBLE) / (CAST(s.n AS DOUBLE) * CAST(n0 + n1 AS DOUBLE)) END AS p
    FROM classes c JOIN sizes s USING (corpus)
),
model AS (
    SELECT t.corpus, t.w1, t.w2, t.w3, t.r, coalesce(cp.p, 0.0) AS p
    FROM counts t LEFT JOIN class_probs cp ON cp.corpus = t.corpus AND cp.r = t.r
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank
    FROM model
)"""

#: The steps from lines to the ranked model, for further statements to build on.
COUNTS_STEPS = _COUNTS

PARSE_RECORDS_SQL = "WITH " + _PARSED + "\nSELECT * FROM parsed"
FILTER_MALFORMED_SQL = "WITH " + _PARSED + "\nSELECT * FROM wellformed"
FILTER_STOPWORDS_SQL = "WITH " + _PARSED + "\nSELECT * FROM kept"
SPLIT_CORPUS_SQL = "WITH " + _PARSED + "\nSELECT * FROM split"
SECTION_COUNTS_SQL = "WITH " + _COUNTS + "\nSELECT * FROM halves"
TOTAL_COUNTS_SQL = "WITH " + _COUNTS + "\nSELECT * FROM counts"
CORPUS_SIZE_SQL = "WITH " + _COUNTS + "\nSELECT * FROM sizes"
HELD_OUT_PAIRS_SQL = "WITH " + _COUNTS + "\nSELECT * FROM pairs"
COUNT_OF_COUNTS_SQL = "WITH " + _COUNTS + "\nSELECT corpus, r, n0, n1 FROM classes"
HELD_OUT_MASS_SQL = "WITH " + _COUNTS + "\nSELECT corpus, r, t0, t1 FROM classes"
CLASS_TABLE_SQL = "WITH " + _COUNTS + "\nSELECT corpus, r, n0, n1, t0, t1, n, p FROM class_probs"
DELETED_ESTIMATE_SQL = "WITH " + _COUNTS + "\nSELECT corpus, r, p FROM class_probs"
ASSIGN_PROBABILITIES_SQL = "WITH " + _COUNTS + "\nSELECT * FROM model"
TRIGRAM_MODEL_SQL = "WITH " + _COUNTS + "\nSELECT * FROM ranked"
COUNT_TRIGRAMS_JOB_SQL = TOTAL_COUNTS_SQL
COUNTS_ROUNDTRIP_SQL = TOTAL_COUNTS_SQL

MODEL_WITH_FIXED_CORPUS_SIZE_SQL = "WITH " + _COUNTS + r""",
fixed AS (
    SELECT t.corpus, t.w1, t.w2, t.w3, t.r,
           coalesce(CASE WHEN c.t0 + c.t1 = 0 THEN 0.0
                         ELSE CAST(c.t0 + c.t1 AS DOUBLE) / (47577291.0 * CAST(c.n0 + c.n1 AS DOUBLE)) END, 0.0) AS p
    FROM counts t LEFT JOIN classes c ON c.corpus = t.corpus AND c.r = t.r
)
SELECT *, CAST(row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank
FROM fixed"""

ORDER_MODEL_SQL = "WITH " + _COUNTS + r"""
SELECT *, CAST(row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY corpus ORDER BY w1, w2, p DESC, w3) AS position
FROM model"""

NEXT_WORDS_SQL = "WITH " + _COUNTS + r"""
SELECT corpus, w1, w2, w3, p, rank, count(*) OVER (PARTITION BY corpus, w1, w2) AS continuations
FROM ranked"""

NEXT_WORDS_TOP_K_SQL = "WITH " + _COUNTS + "\nSELECT corpus, w1, w2, w3, p, rank FROM ranked WHERE rank <= 5"

NEXT_WORDS_FOR_REQUESTS_SQL = "WITH " + _COUNTS + r""",
asked AS (SELECT DISTINCT * FROM prefix_requests)
SELECT a.request_id, m.corpus, m.w3, m.p, m.rank
FROM asked a JOIN ranked m ON m.w1 = a.w1 AND m.w2 = a.w2
WHERE a.k IS NULL OR m.rank <= a.k"""

PREFIX_SUMMARY_SQL = "WITH " + _COUNTS + r"""
SELECT corpus, w1, w2, count(*) AS continuations, CAST(sum(r) AS BIGINT) AS occurrences, sum(p) AS p_sum,
       arg_min(w3, rank) AS best_w3, max(p) AS best_p
FROM ranked GROUP BY corpus, w1, w2"""

ZERO_PROBABILITY_AUDIT_SQL = "WITH " + _COUNTS + r"""
SELECT m.corpus, m.w1, m.w2, m.w3, m.r,
       CASE WHEN c.r IS NULL THEN 'unseen_class' ELSE 'zero_held_out' END AS reason
FROM model m LEFT JOIN classes c ON c.corpus = m.corpus AND c.r = m.r
WHERE m.p = 0.0"""

ZERO_PROBABILITY_SUMMARY_SQL = "WITH " + _COUNTS + r""",
audit AS (
    SELECT m.corpus, m.r, CASE WHEN c.r IS NULL THEN 'unseen_class' ELSE 'zero_held_out' END AS reason
    FROM model m LEFT JOIN classes c ON c.corpus = m.corpus AND c.r = m.r
    WHERE m.p = 0.0
)
SELECT corpus, reason, count(*) AS trigrams, CAST(sum(r) AS BIGINT) AS occurrences,
       min(r) AS min_r, max(r) AS max_r
FROM audit GROUP BY corpus, reason"""

SPLIT_BALANCE_SQL = "WITH " + _PARSED + r""",
valid AS (SELECT * FROM split WHERE occurrences IS NOT NULL),
grid AS (SELECT DISTINCT corpus, s.section FROM valid, (VALUES (0), (1)) s(section)),
halves AS (
    SELECT corpus, section, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences,
           count(DISTINCT (w1, w2, w3)) AS trigrams
    FROM valid GROUP BY corpus, section
),
full_grid AS (
    SELECT g.corpus, g.section, coalesce(h.records, 0) AS records,
           coalesce(h.occurrences, 0) AS occurrences, coalesce(h.trigrams, 0) AS trigrams
    FROM grid g LEFT JOIN halves h USING (corpus, section)
)
SELECT corpus, section, records, occurrences, trigrams,
       CASE WHEN sum(occurrences) OVER (PARTITION BY corpus) = 0 THEN 0.0
            ELSE occurrences / sum(occurrences) OVER (PARTITION BY corpus) END AS share
FROM full_grid"""

STOPWORD_HIT_REPORT_SQL = "WITH " + _PARSED + r""",
stops AS (SELECT DISTINCT corpus, word FROM stop_words)
SELECT s.corpus, s.word, count(r.line_id) AS records, CAST(coalesce(sum(r.occurrences), 0) AS BIGINT) AS occurrences
FROM stops s LEFT JOIN wellformed r
  ON r.corpus = s.corpus AND r.occurrences IS NOT NULL AND s.word IN (r.w1, r.w2, r.w3)
GROUP BY s.corpus, s.word"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH parts AS (
    SELECT line_id, source_file, value,
           string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
    FROM ngram_lines
),
toks AS (
    SELECT *, string_split(rtrim(f[1], ' '), ' ') AS t,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
    FROM parts
),
reasons AS (
    SELECT line_id, source_file, value,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN len(t) < 3 THEN 'too_few_words'
                WHEN NOT regexp_full_match(c, '\+?[0-9]+') OR TRY_CAST(ltrim(c, '+') AS BIGINT) IS NULL
                     THEN 'bad_count' END AS reason
    FROM toks
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

REPEATED_LINE_REPORT_SQL = r"""
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, count(DISTINCT source_file) AS files
FROM ngram_lines GROUP BY value HAVING count(*) > 1"""

STAGE_ROW_COUNTS_SQL = "WITH " + _COUNTS + r""",
corpora AS (SELECT DISTINCT corpus FROM parsed),
figures AS (
    SELECT 'input' AS stage, corpus, count(*) AS n FROM parsed GROUP BY corpus
    UNION ALL SELECT 'well_formed', corpus, count(*) FROM wellformed GROUP BY corpus
    UNION ALL SELECT 'valid_count', corpus, count(*) FROM wellformed WHERE occurrences IS NOT NULL GROUP BY corpus
    UNION ALL SELECT 'kept', corpus, count(*) FROM kept WHERE occurrences IS NOT NULL GROUP BY corpus
    UNION ALL SELECT 'trigrams', corpus, count(*) FROM counts GROUP BY corpus
    UNION ALL SELECT 'held_out_pairs', corpus, count(*) FROM pairs GROUP BY corpus
    UNION ALL SELECT 'classes', corpus, count(*) FROM classes GROUP BY corpus
    UNION ALL SELECT 'model', corpus, count(*) FROM model GROUP BY corpus
    UNION ALL SELECT 'zero_p', corpus, count(*) FROM model WHERE p = 0.0 GROUP BY corpus
),
stages AS (SELECT * FROM (VALUES ('input'), ('well_formed'), ('valid_count'), ('kept'), ('trigrams'),
                                 ('held_out_pairs'), ('classes'), ('model'), ('zero_p')) v(stage))
SELECT c.corpus, s.stage, CAST(coalesce(f.n, 0) AS BIGINT) AS n_rows
FROM corpora c CROSS JOIN stages s LEFT JOIN figures f ON f.corpus = c.corpus AND f.stage = s.stage"""

# Documents -> trigram records per year.
_DOC_RECORDS = r"""
toks AS (
    SELECT doc_id, lang, list_filter(regexp_split_to_array(text, '[ \t\n\r]+'), lambda x: x <> '') AS t
    FROM documents
),
occ AS (
    SELECT doc_id, lang, t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS w3, CAST(2000 + doc_id % 20 AS VARCHAR) AS year
    FROM (SELECT doc_id, lang, t, unnest(range(1, len(t) - 1)) AS i FROM toks WHERE len(t) >= 3)
),
records AS (
    SELECT w1, w2, w3, year, count(*) AS occurrences FROM occ GROUP BY w1, w2, w3, year
)"""

TEXT_TO_NGRAMS_SQL = "WITH " + _DOC_RECORDS + "\nSELECT * FROM records"


def _document_model(group: str) -> str:
    """The document model, grouped by ``group`` (a column of ``documents``, or a constant)."""
    return "WITH " + _DOC_RECORDS + rf""",
grecords AS (
    SELECT {group} AS g, w1, w2, w3, year, count(*) AS occurrences FROM occ GROUP BY ALL
),
dkept AS (
    SELECT * FROM grecords
    WHERE NOT (w1 IN ('the', 'of', 'and', 'to', 'in', 'a', 'de', 'la', 'der', 'die', 'en', '|')
            OR w2 IN ('the', 'of', 'and', 'to', 'in', 'a', 'de', 'la', 'der', 'die', 'en', '|')
            OR w3 IN ('the', 'of', 'and', 'to', 'in', 'a', 'de', 'la', 'der', 'die', 'en', '|'))
),
dsplit AS (
    SELECT *, (('0x' || substr(md5('42|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS section
    FROM dkept
),
dcounts AS (
    SELECT g, w1, w2, w3,
           CAST(sum(occurrences) FILTER (WHERE section = 0) AS BIGINT) AS r0_,
           CAST(sum(occurrences) FILTER (WHERE section = 1) AS BIGINT) AS r1_
    FROM dsplit GROUP BY g, w1, w2, w3
),
dc AS (SELECT g, w1, w2, w3, coalesce(r0_, 0) AS r0, coalesce(r1_, 0) AS r1, coalesce(r0_, 0) + coalesce(r1_, 0) AS r FROM dcounts),
dsizes AS (SELECT g, sum(r) AS n FROM dc GROUP BY g),
dpairs AS (
    SELECT g, 0 AS section, r0 AS r, r1 AS other FROM dc WHERE r0 > 0
    UNION ALL SELECT g, 1, r1, r0 FROM dc WHERE r1 > 0
),
dclasses AS (
    SELECT g, r, count(*) FILTER (WHERE section = 0) AS n0, count(*) FILTER (WHERE section = 1) AS n1,
           coalesce(sum(other) FILTER (WHERE section = 0), 0) AS t0,
           coalesce(sum(other) FILTER (WHERE section = 1), 0) AS t1
    FROM dpairs GROUP BY g, r
),
dprobs AS (
    SELECT c.g, c.r, CASE WHEN t0 + t1 = 0 THEN 0.0
                     ELSE CAST(t0 + t1 AS DOUBLE) / (CAST(s.n AS DOUBLE) * CAST(n0 + n1 AS DOUBLE)) END AS p
    FROM dclasses c JOIN dsizes s ON c.g IS NOT DISTINCT FROM s.g
),
dmodel AS (
    SELECT t.g, t.w1, t.w2, t.w3, t.r, coalesce(p.p, 0.0) AS p
    FROM dc t LEFT JOIN dprobs p ON p.g IS NOT DISTINCT FROM t.g AND p.r = t.r
)
SELECT *, CAST(row_number() OVER (PARTITION BY g, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank FROM dmodel"""


DOCUMENTS_TRIGRAM_MODEL_SQL = f"SELECT w1, w2, w3, r, p, rank FROM ({_document_model('1')})"
PER_LANGUAGE_TRIGRAM_MODEL_SQL = f"SELECT g AS lang, w1, w2, w3, r, p, rank FROM ({_document_model('lang')})"

# Saved counts and published models.
_SAVED = r"""
combined AS (
    SELECT w1, w2, w3, CAST(sum(r0) AS BIGINT) AS r0, CAST(sum(r1) AS BIGINT) AS r1
    FROM (SELECT DISTINCT batch_id, w1, w2, w3, r0, r1 FROM saved_counts)
    GROUP BY w1, w2, w3
)"""


def _one_corpus_model(counts: str) -> str:
    """Deleted estimation over one table ``counts(w1, w2, w3, r0, r1, r)``."""
    return rf"""
osizes AS (SELECT sum(r) AS n FROM {counts}),
opairs AS (
    SELECT 0 AS section, r0 AS r, r1 AS other FROM {counts} WHERE r0 > 0
    UNION ALL SELECT 1, r1, r0 FROM {counts} WHERE r1 > 0
),
oclasses AS (
    SELECT r, count(*) FILTER (WHERE section = 0) AS n0, count(*) FILTER (WHERE section = 1) AS n1,
           coalesce(sum(other) FILTER (WHERE section = 0), 0) AS t0,
           coalesce(sum(other) FILTER (WHERE section = 1), 0) AS t1
    FROM opairs GROUP BY r
),
oprobs AS (
    SELECT r, CASE WHEN t0 + t1 = 0 THEN 0.0
                   ELSE CAST(t0 + t1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n0 + n1 AS DOUBLE)) END AS p
    FROM oclasses, osizes
),
omodel AS (
    SELECT t.w1, t.w2, t.w3, t.r0, t.r1, t.r, coalesce(p.p, 0.0) AS p
    FROM {counts} t LEFT JOIN oprobs p ON p.r = t.r
)"""


ESTIMATE_PROBABILITIES_JOB_SQL = "WITH " + _SAVED + r""",
scounts AS (SELECT *, r0 + r1 AS r FROM combined WHERE r0 + r1 > 0),""" + _one_corpus_model("scounts") + """
SELECT * FROM omodel"""

_MODEL_ROWS = r"""
mparts AS (
    SELECT line_id, value, string_split(value, chr(9)) AS f FROM model_lines
),
mtoks AS (
    SELECT *, string_split(f[1], ' ') AS t,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(f[2] AS DOUBLE) END AS pv
    FROM mparts
),
mrows AS (
    SELECT line_id, t[1] AS w1, t[2] AS w2, t[3] AS w3, pv AS p FROM mtoks
    WHERE len(f) >= 2 AND len(t) >= 3 AND pv IS NOT NULL AND isfinite(pv)
),
stored AS (SELECT w1, w2, w3, max(p) AS p FROM (SELECT DISTINCT w1, w2, w3, p FROM mrows) GROUP BY w1, w2, w3)"""

SCAN_MODEL_TSV_SQL = "WITH " + _MODEL_ROWS + "\nSELECT * FROM mrows"

QUARANTINE_BAD_MODEL_LINES_SQL = "WITH " + _MODEL_ROWS + r"""
SELECT line_id, value, reason FROM (
    SELECT line_id, value,
           CASE WHEN len(f) < 2 THEN 'no_tab'
                WHEN len(t) < 3 THEN 'too_few_words'
                WHEN pv IS NULL OR NOT isfinite(pv) THEN 'bad_p'
                WHEN pv < 0 OR pv > 1 THEN 'out_of_range' END AS reason
    FROM mtoks
) WHERE reason IS NOT NULL"""

MODEL_LOOKUP_SQL = "WITH " + _MODEL_ROWS + r""",
sranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank FROM stored
),
asked AS (SELECT DISTINCT * FROM prefix_requests)
SELECT a.request_id, m.w3, m.p, m.rank
FROM asked a JOIN sranked m ON m.w1 = a.w1 AND m.w2 = a.w2
WHERE a.k IS NULL OR m.rank <= a.k"""

COMPARE_MODEL_RUNS_SQL = "WITH " + _MODEL_ROWS + "," + _SAVED + r""",
scounts AS (SELECT *, r0 + r1 AS r FROM combined WHERE r0 + r1 > 0),""" + _one_corpus_model("scounts") + r"""
SELECT coalesce(o.w1, n.w1) AS w1, coalesce(o.w2, n.w2) AS w2, coalesce(o.w3, n.w3) AS w3,
       o.p AS p_old, n.p AS p_new,
       CASE WHEN n.w1 IS NULL THEN 'removed' WHEN o.w1 IS NULL THEN 'added'
            WHEN o.p = n.p THEN 'same' ELSE 'changed' END AS status
FROM stored o FULL OUTER JOIN omodel n ON o.w1 = n.w1 AND o.w2 = n.w2 AND o.w3 = n.w3"""

AUDIT_SAVED_COUNTS_SQL = r"""
WITH copies AS (
    SELECT batch_id, w1, w2, w3, r0, r1, count(*) AS c FROM saved_counts GROUP BY ALL
)
SELECT w1, w2, w3, CAST(sum(c - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE r0 = 0 AND r1 = 0) AS zero_rows,
       count(DISTINCT batch_id) AS batches
FROM copies GROUP BY w1, w2, w3
HAVING sum(c - 1) > 0 OR count(*) FILTER (WHERE r0 = 0 AND r1 = 0) > 0 OR count(DISTINCT batch_id) > 1"""

_MERGED = "WITH " + _COUNTS + "," + _SAVED + r""",
fresh AS (SELECT w1, w2, w3, sum(r0) AS r0, sum(r1) AS r1 FROM counts GROUP BY w1, w2, w3),
merged AS (
    SELECT coalesce(o.w1, n.w1) AS w1, coalesce(o.w2, n.w2) AS w2, coalesce(o.w3, n.w3) AS w3,
           CAST(coalesce(o.r0, 0) + coalesce(n.r0, 0) AS BIGINT) AS r0,
           CAST(coalesce(o.r1, 0) + coalesce(n.r1, 0) AS BIGINT) AS r1,
           CASE WHEN o.w1 IS NOT NULL AND n.w1 IS NOT NULL THEN 'both'
                WHEN o.w1 IS NOT NULL THEN 'old' ELSE 'new' END AS origin
    FROM combined o FULL OUTER JOIN fresh n ON o.w1 = n.w1 AND o.w2 = n.w2 AND o.w3 = n.w3
),
mcounts AS (SELECT w1, w2, w3, r0, r1, r0 + r1 AS r, origin FROM merged WHERE r0 + r1 > 0)"""

MERGE_NEW_COUNTS_SQL = _MERGED + "\nSELECT * FROM mcounts"

INCREMENTAL_MODEL_UPDATE_SQL = _MERGED + "," + _one_corpus_model("mcounts") + r"""
SELECT w1, w2, w3, r, p, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank
FROM omodel"""

SEED_SENSITIVITY_SQL = "WITH " + _PARSED + r""",
seeds AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) v(seed)),
sk AS (
    SELECT s.seed, k.corpus, k.w1, k.w2, k.w3, k.occurrences,
           (('0x' || substr(md5(CAST(s.seed AS VARCHAR) || '|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS section
    FROM kept k, seeds s WHERE k.occurrences IS NOT NULL
),
sc AS (
    SELECT seed, corpus, w1, w2, w3,
           coalesce(sum(occurrences) FILTER (WHERE section = 0), 0) AS r0,
           coalesce(sum(occurrences) FILTER (WHERE section = 1), 0) AS r1
    FROM sk GROUP BY ALL
),
sct AS (SELECT *, r0 + r1 AS r FROM sc WHERE r0 + r1 > 0),
ssizes AS (SELECT seed, corpus, sum(r) AS n FROM sct GROUP BY ALL),
spairs AS (
    SELECT seed, corpus, 0 AS section, r0 AS r, r1 AS other FROM sct WHERE r0 > 0
    UNION ALL SELECT seed, corpus, 1, r1, r0 FROM sct WHERE r1 > 0
),
sclasses AS (
    SELECT seed, corpus, r, count(*) FILTER (WHERE section = 0) AS n0, count(*) FILTER (WHERE section = 1) AS n1,
           coalesce(sum(other) FILTER (WHERE section = 0), 0) AS t0,
           coalesce(sum(other) FILTER (WHERE section = 1), 0) AS t1
    FROM spairs GROUP BY ALL
),
sprobs AS (
    SELECT c.seed, c.corpus, c.r, CASE WHEN t0 + t1 = 0 THEN 0.0
        ELSE CAST(t0 + t1 AS DOUBLE) / (CAST(s.n AS DOUBLE) * CAST(n0 + n1 AS DOUBLE)) END AS p
    FROM sclasses c JOIN ssizes s USING (seed, corpus)
),
smodel AS (
    SELECT t.seed, t.corpus, t.w1, t.w2, t.w3, t.r, coalesce(p.p, 0.0) AS p
    FROM sct t LEFT JOIN sprobs p USING (seed, corpus, r)
)
SELECT corpus, w1, w2, w3, max(r) AS r, min(p) AS p_min, max(p) AS p_max, avg(p) AS p_mean,
       CAST(count(*) FILTER (WHERE p = 0.0) AS INTEGER) AS zero_runs
FROM smodel GROUP BY corpus, w1, w2, w3"""

# Query name -> reference SQL, for the queries whose result SQL can state.
REFERENCE_SQL = {
    "parse_records": PARSE_RECORDS_SQL,
    "filter_malformed": FILTER_MALFORMED_SQL,
    "filter_stopwords": FILTER_STOPWORDS_SQL,
    "split_corpus": SPLIT_CORPUS_SQL,
    "section_counts": SECTION_COUNTS_SQL,
    "total_counts": TOTAL_COUNTS_SQL,
    "corpus_size": CORPUS_SIZE_SQL,
    "held_out_pairs": HELD_OUT_PAIRS_SQL,
    "count_of_counts": COUNT_OF_COUNTS_SQL,
    "held_out_mass": HELD_OUT_MASS_SQL,
    "class_table": CLASS_TABLE_SQL,
    "deleted_estimate": DELETED_ESTIMATE_SQL,
    "assign_probabilities": ASSIGN_PROBABILITIES_SQL,
    "trigram_model": TRIGRAM_MODEL_SQL,
    "model_with_fixed_corpus_size": MODEL_WITH_FIXED_CORPUS_SIZE_SQL,
    "order_model": ORDER_MODEL_SQL,
    "count_trigrams_job": COUNT_TRIGRAMS_JOB_SQL,
    "counts_roundtrip": COUNTS_ROUNDTRIP_SQL,
    "next_words": NEXT_WORDS_SQL,
    "next_words_top_k": NEXT_WORDS_TOP_K_SQL,
    "next_words_for_requests": NEXT_WORDS_FOR_REQUESTS_SQL,
    "prefix_summary": PREFIX_SUMMARY_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "text_to_ngrams": TEXT_TO_NGRAMS_SQL,
    "documents_trigram_model": DOCUMENTS_TRIGRAM_MODEL_SQL,
    "per_language_trigram_model": PER_LANGUAGE_TRIGRAM_MODEL_SQL,
    "estimate_probabilities_job": ESTIMATE_PROBABILITIES_JOB_SQL,
    "scan_model_tsv": SCAN_MODEL_TSV_SQL,
    "quarantine_bad_model_lines": QUARANTINE_BAD_MODEL_LINES_SQL,
    "model_lookup": MODEL_LOOKUP_SQL,
    "compare_model_runs": COMPARE_MODEL_RUNS_SQL,
    "audit_saved_counts": AUDIT_SAVED_COUNTS_SQL,
    "merge_new_counts": MERGE_NEW_COUNTS_SQL,
    "incremental_model_update": INCREMENTAL_MODEL_UPDATE_SQL,
}
