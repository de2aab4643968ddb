"""What the smoothed models and the trigram comparisons return, stated as SQL for DuckDB over the same tables."""

from __future__ import annotations

from heldout.plans.model import DOCUMENT_STOP_WORDS
from heldout.plans.reference_sql import COUNTS_STEPS

_KNESER_NEY = COUNTS_STEPS + r""",
k AS (SELECT corpus, w2 AS v, w3 AS w, count(*) AS k FROM counts GROUP BY ALL),
d AS (
    SELECT corpus, coalesce(count(*) FILTER (WHERE r = 1) / nullif(count(*) FILTER (WHERE r = 1) + 2 * count(*) FILTER (WHERE r = 2), 0), 0) AS d3
    FROM counts GROUP BY corpus
),
d2 AS (
    SELECT corpus, coalesce(count(*) FILTER (WHERE k = 1) / nullif(count(*) FILTER (WHERE k = 1) + 2 * count(*) FILTER (WHERE k = 2), 0), 0) AS d2
    FROM k GROUP BY corpus
),
p1 AS (SELECT corpus, w, count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS p1 FROM k GROUP BY corpus, w),
p2 AS (
    SELECT corpus, v, w, (greatest(k - d2, 0) + d2 * count(*) OVER of_v * p1) / sum(k) OVER of_v AS lower_p
    FROM k JOIN d2 USING (corpus) JOIN p1 USING (corpus, w) WINDOW of_v AS (PARTITION BY corpus, v)
),
kn AS (
    SELECT c.corpus, w1, w2, w3, r, sum(r) OVER prefix AS total, lower_p, d3 * count(*) OVER prefix / sum(r) OVER prefix AS backoff, d3
    FROM counts c JOIN d USING (corpus) JOIN p2 ON p2.corpus = c.corpus AND v = w2 AND w = w3
    WINDOW prefix AS (PARTITION BY c.corpus, w1, w2)
),
kneser_ney AS (SELECT *, greatest(r - d3, 0) / total + backoff * lower_p AS p FROM kn)"""

KNESER_NEY_MODEL_SQL = "WITH " + _KNESER_NEY + r"""
SELECT corpus, w1, w2, w3, r, p, lower_p, backoff,
       CAST(row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank
FROM kneser_ney"""

PRUNED_MODEL_SQL = "WITH " + _KNESER_NEY + r""",
sums AS (
    SELECT *, 1 - sum(p) OVER prefix AS u, 1 - sum(lower_p) OVER prefix AS v, count(*) OVER prefix AS kinds
    FROM kneser_ney WINDOW prefix AS (PARTITION BY corpus, w1, w2)
),
losses AS (
    SELECT *, total * (p * ln(p / ((u + p) / (v + lower_p) * lower_p))
                       + CASE WHEN backoff = 0 THEN 0 ELSE u * ln(backoff / ((u + p) / (v + lower_p))) END) AS loss
    FROM sums
)
SELECT corpus, w1, w2, w3, p, loss,
       CASE WHEN count(*) OVER prefix = kinds THEN backoff ELSE (1 - sum(p) OVER prefix) / (1 - sum(lower_p) OVER prefix) END AS backoff
FROM losses WHERE loss >= 5 WINDOW prefix AS (PARTITION BY corpus, w1, w2)"""

GOOD_TURING_MODEL_SQL = "WITH " + COUNTS_STEPS + r""",
gt AS (SELECT corpus, r, count(*) AS n FROM counts GROUP BY ALL),
near AS (
    SELECT *, coalesce(lag(r) OVER up, 0) AS q, coalesce(lead(r) OVER up, 2 * r - coalesce(lag(r) OVER up, 0)) AS t,
           CASE WHEN lead(r) OVER up = r + 1 THEN lead(n) OVER up END AS m
    FROM gt WINDOW up AS (PARTITION BY corpus ORDER BY r)
),
line AS (SELECT corpus, regr_slope(ln(2 * n / (t - q)), ln(r)) AS b, count(*) AS points FROM near GROUP BY corpus),
xy AS (SELECT *, r * pow(1 + 1 / r, b + 1) AS y, (r + 1) * m / n AS x FROM near JOIN line USING (corpus)),
judged AS (
    SELECT *, bool_or(NOT coalesce(abs(x - y) > 1.96 * (r + 1) / n * sqrt(m * (1 + m / n)), false))
                  OVER (PARTITION BY corpus ORDER BY r) AS smooth
    FROM xy
),
stars AS (SELECT *, CASE WHEN points = 1 THEN r WHEN smooth THEN y ELSE x END AS r_star FROM judged),
known AS (SELECT corpus, sum(n * r_star) AS stars, coalesce(sum(n) FILTER (WHERE r = 1), 0) / sum(n * r) AS once, sum(n * r) AS size FROM stars GROUP BY corpus)
SELECT c.corpus, w1, w2, w3, c.r, CAST(r_star AS DOUBLE) AS r_star,
       CASE WHEN points = 1 THEN c.r / size ELSE (1 - once) * r_star / stars END AS p
FROM counts c JOIN stars s ON s.corpus = c.corpus AND s.r = c.r JOIN known k ON k.corpus = c.corpus"""

# Edit distances of whole code points; words of very different lengths cannot be neighbours.
OUTRANKING_MISSPELLINGS_SQL = "WITH " + COUNTS_STEPS + r""",
candidates AS (
    SELECT a.corpus, a.w1, a.w2, a.w3, a.r, a.p, b.r AS rare_r, b.p AS rare_p, t.position,
           [a.w1, a.w2, a.w3][t.position] AS word, [b.w1, b.w2, b.w3][t.position] AS rare_word
    FROM model a JOIN model b ON a.corpus = b.corpus AND a.r > b.r AND a.p < b.p
    JOIN (SELECT unnest([1, 2, 3]) AS position) t
      ON (a.w1 = b.w1 OR t.position = 1) AND (a.w2 = b.w2 OR t.position = 2) AND (a.w3 = b.w3 OR t.position = 3)
),
edits AS (
    SELECT *, list_filter(range(1, greatest(length(word), length(rare_word)) + 1), lambda i:
               (length(word) = length(rare_word) AND word[:i - 1] = rare_word[:i - 1] AND word[i + 1:] = rare_word[i + 1:])
               OR (length(word) = length(rare_word) + 1 AND word[:i - 1] || word[i + 1:] = rare_word)
               OR (length(word) + 1 = length(rare_word) AND rare_word[:i - 1] || rare_word[i + 1:] = word)) AS places
    FROM candidates WHERE abs(length(word) - length(rare_word)) <= 1 AND word <> rare_word
)
SELECT corpus, w1, w2, w3, CAST(position AS INTEGER) AS position, rare_word, r, p, rare_r, rare_p FROM edits WHERE len(places) > 0"""

COLLOCATIONS_BY_DECADE_SQL = "WITH " + COUNTS_STEPS + r""",
sums AS (
    SELECT corpus, CAST(year AS INTEGER) // 10 * 10 AS decade, w1, w2, w3, CAST(sum(occurrences) AS BIGINT) AS o
    FROM kept WHERE occurrences IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') GROUP BY ALL HAVING sum(occurrences) > 0
),
margins AS (
    SELECT *, sum(o) OVER (PARTITION BY corpus, decade, w1, w2) AS a, sum(o) OVER (PARTITION BY corpus, decade, w3) AS b,
           CAST(sum(o) OVER (PARTITION BY corpus, decade) AS DOUBLE) AS n
    FROM sums
),
cells AS (
    SELECT *, a * b / n AS expected,
           [{'o': o, 'e': a * b / n}, {'o': a - o, 'e': a * (n - b) / n}, {'o': b - o, 'e': (n - a) * b / n},
            {'o': n - a - b + o, 'e': (n - a) * (n - b) / n}] AS cell
    FROM margins
),
scores AS (
    SELECT *, round((CASE WHEN o < expected THEN -2 ELSE 2 END) * list_sum(list_transform(cell, lambda c:
                  CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END)), 6) AS score
    FROM cells
)
SELECT corpus, decade, w1, w2, w3, o AS occurrences, expected, score,
       CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY score DESC, w1, w2, w3) AS INTEGER) AS rank
FROM scores"""

_STOP_LIST = ", ".join(f"'{word}'" for word in DOCUMENT_STOP_WORDS)
PERPLEXITY_BY_DOCUMENT_SOURCE_SQL = rf"""
WITH toks AS (
    SELECT doc_id, source, list_filter(regexp_split_to_array(text, '[ \t\n\r]+'), lambda x: x <> '') AS t FROM documents
),
occ AS (
    SELECT source, t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS w3, CAST(2000 + doc_id % 20 AS VARCHAR) AS year
    FROM (SELECT doc_id, source, t, unnest(range(1, len(t) - 1)) AS i FROM toks WHERE len(t) >= 3)
),
kept AS (
    SELECT *, (('0x' || substr(md5('42|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS section,
           (('0x' || substr(md5('43|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS part
    FROM occ WHERE w1 NOT IN ({_STOP_LIST}) AND w2 NOT IN ({_STOP_LIST}) AND w3 NOT IN ({_STOP_LIST})
),
words AS (SELECT CAST(count(DISTINCT w) AS DOUBLE) AS v FROM (SELECT unnest([w1, w2, w3]) AS w FROM kept)),
c AS (
    SELECT section, w1, w2, w3, count(*) FILTER (WHERE part = 0) AS r0, count(*) FILTER (WHERE part = 1) AS r1, count(*) AS r
    FROM kept GROUP BY ALL
),
n AS (SELECT section, sum(r) AS n FROM c GROUP BY section),
h AS (SELECT section, r0 AS r, r1 AS other FROM c WHERE r0 > 0 UNION ALL SELECT section, r1, r0 FROM c WHERE r1 > 0),
q AS (SELECT section, r, sum(other) / (any_value(n) * count(*)) AS p FROM h JOIN n USING (section) GROUP BY section, r),
p0 AS (
    SELECT section, (coalesce(sum(r1) FILTER (WHERE r0 = 0), 0) + coalesce(sum(r0) FILTER (WHERE r1 = 0), 0))
           / (sum(r) * (2 * pow(any_value(v), 3) - count(*) FILTER (WHERE r0 > 0) - count(*) FILTER (WHERE r1 > 0))) AS p0
    FROM c, words GROUP BY section
),
m AS (SELECT c.section, w1, w2, w3, coalesce(p, 0) AS p FROM c LEFT JOIN q ON q.section = c.section AND q.r = c.r),
judged AS (
    SELECT k.source, m.p, CASE WHEN m.p > 0 THEN m.p ELSE coalesce(p0, 0) END AS used
    FROM kept k LEFT JOIN m ON m.section = 1 - k.section AND m.w1 = k.w1 AND m.w2 = k.w2 AND m.w3 = k.w3
    LEFT JOIN p0 ON p0.section = 1 - k.section
),
sources AS (
    SELECT source, count(*) AS occurrences, count(*) FILTER (WHERE p IS NULL) AS unseen, count(*) FILTER (WHERE p = 0) AS zero_p,
           CASE WHEN min(used) > 0 THEN -avg(log2(nullif(used, 0))) END AS cross_entropy
    FROM judged GROUP BY source
)
SELECT *, pow(2, cross_entropy) AS perplexity,
       CASE WHEN cross_entropy IS NOT NULL THEN CAST(row_number() OVER (ORDER BY cross_entropy NULLS LAST, source) AS INTEGER) END AS rank
FROM sources"""

SMOOTHING_SQL = {
}
