"""What the evaluation reports return, stated as SQL for DuckDB over the same tables."""

from __future__ import annotations

from heldout.plans.reference_sql import COUNTS_STEPS

# Each half of the split gives a model of its own, from a second split by seed 43.
_HALF_MODELS = COUNTS_STEPS + r""",
half_records AS (
    SELECT *, section AS half,
           (('0x' || substr(md5('43|' || w1 || ' ' || w2 || ' ' || w3 || '|' || year), 1, 8))::BIGINT) % 2 AS part
    FROM split WHERE occurrences IS NOT NULL
),
hc AS (
    SELECT corpus, half, w1, w2, w3, coalesce(sum(occurrences) FILTER (WHERE part = 0), 0) AS r0,
           coalesce(sum(occurrences) FILTER (WHERE part = 1), 0) AS r1, sum(occurrences) AS r
    FROM half_records GROUP BY ALL HAVING sum(occurrences) > 0
),
hp AS (
    SELECT corpus, half, r0 AS c, r1 AS other FROM hc WHERE r0 > 0
    UNION ALL SELECT corpus, half, r1, r0 FROM hc WHERE r1 > 0
),
hn AS (SELECT corpus, half, sum(r) AS n FROM hc GROUP BY ALL),
hq AS (
    SELECT corpus, half, c, CAST(sum(other) AS DOUBLE) / (CAST(any_value(n) AS DOUBLE) * count(*)) AS p
    FROM hp JOIN hn USING (corpus, half) GROUP BY ALL
),
hm AS (
    SELECT hc.*, coalesce(hq.p, 0.0) AS p
    FROM hc LEFT JOIN hq ON hq.corpus = hc.corpus AND hq.half = hc.half AND hq.c = hc.r
)"""

HELDOUT_PERPLEXITY_SQL = "WITH " + _HALF_MODELS + r""",
judged AS (
    SELECT a.corpus, a.r, b.p FROM hm a
    LEFT JOIN hm b ON b.corpus = a.corpus AND b.half = 1 - a.half AND b.w1 = a.w1 AND b.w2 = a.w2 AND b.w3 = a.w3
)
SELECT corpus, CAST(sum(r) AS BIGINT) AS occurrences,
       CAST(coalesce(sum(r) FILTER (WHERE p IS NULL), 0) AS BIGINT) AS unseen,
       CAST(coalesce(sum(r) FILTER (WHERE p = 0), 0) AS BIGINT) AS zero_p,
       -sum(r * log2(p)) FILTER (WHERE p > 0) / sum(r) FILTER (WHERE p > 0) AS cross_entropy,
       pow(2, -sum(r * log2(p)) FILTER (WHERE p > 0) / sum(r) FILTER (WHERE p > 0)) AS perplexity
FROM judged GROUP BY corpus"""

NEXT_WORD_ACCURACY_SQL = "WITH " + _HALF_MODELS + r""",
places AS (
    SELECT *, 'probability' AS ranking, row_number() OVER (PARTITION BY corpus, half, w1, w2 ORDER BY p DESC, w3) AS place FROM hm
    UNION ALL
    SELECT *, 'count', row_number() OVER (PARTITION BY corpus, half, w1, w2 ORDER BY r DESC, w3) FROM hm
)
SELECT a.corpus, a.ranking, CAST(sum(a.r) AS BIGINT) AS tests,
       CAST(coalesce(sum(a.r) FILTER (WHERE EXISTS (
           SELECT 1 FROM hm k WHERE k.corpus = a.corpus AND k.half = 1 - a.half AND k.w1 = a.w1 AND k.w2 = a.w2)), 0) AS BIGINT) AS known,
       CAST(coalesce(sum(a.r) FILTER (WHERE b.place = 1), 0) AS BIGINT) AS top1,
       CAST(coalesce(sum(a.r) FILTER (WHERE b.place <= 5), 0) AS BIGINT) AS top5,
       coalesce(sum(a.r / b.place), 0) / sum(a.r) AS mrr
FROM places a LEFT JOIN places b
  ON b.corpus = a.corpus AND b.ranking = a.ranking AND b.half = 1 - a.half AND b.w1 = a.w1 AND b.w2 = a.w2 AND b.w3 = a.w3
GROUP BY a.corpus, a.ranking"""

CLASS_PROBABILITY_CURVE_SQL = "WITH " + COUNTS_STEPS + r""",
held AS (SELECT corpus, r, count(*) AS trigrams FROM counts GROUP BY corpus, r)
SELECT corpus, r, coalesce(n0, 0) AS n0, coalesce(n1, 0) AS n1, coalesce(p, 0.0) AS p, coalesce(h.trigrams, 0) AS trigrams,
       coalesce(h.trigrams, 0) / s.trigrams AS share
FROM held h FULL JOIN class_probs c USING (corpus, r) JOIN sizes s USING (corpus)"""

TOP_PREFIX_CONTINUATIONS_SQL = "WITH " + COUNTS_STEPS + r""",
weights AS (
    SELECT corpus, w1, w2, count(*) AS records FROM kept k
    WHERE occurrences IS NOT NULL
      AND EXISTS (SELECT 1 FROM counts c WHERE c.corpus = k.corpus AND c.w1 = k.w1 AND c.w2 = k.w2)
    GROUP BY ALL
),
top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus ORDER BY records DESC, w1, w2) AS INTEGER) AS prefix_rank
    FROM weights QUALIFY prefix_rank <= 20
),
words AS (SELECT *, count(*) OVER (PARTITION BY corpus, w1, w2) AS continuations FROM ranked)
SELECT corpus, prefix_rank, w1, w2, records, continuations, rank, w3, p
FROM top JOIN words USING (corpus, w1, w2) WHERE rank <= 5"""

STOP_WORD_CANDIDATES_SQL = "WITH " + COUNTS_STEPS + r""",
valid AS (SELECT * FROM kept WHERE occurrences IS NOT NULL),
each AS (SELECT corpus, occurrences, unnest(list_distinct([w1, w2, w3])) AS word FROM valid),
sums AS (SELECT corpus, word, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM each GROUP BY ALL)
SELECT s.*, CASE WHEN t.total > 0 THEN s.occurrences / t.total ELSE 0.0 END AS share,
       CAST(row_number() OVER (PARTITION BY s.corpus ORDER BY s.occurrences DESC, word) AS INTEGER) AS rank
FROM sums s JOIN (SELECT corpus, sum(occurrences) AS total FROM valid GROUP BY corpus) t USING (corpus)"""

UNANSWERED_REQUESTS_SQL = "WITH " + COUNTS_STEPS + r""",
prefixes AS (SELECT DISTINCT w1, w2, lower(trim(translate(w1, chr(8206) || chr(8207), ''), ' ')) AS c1,
                    lower(trim(translate(w2, chr(8206) || chr(8207), ''), ' ')) AS c2 FROM counts),
reasons AS (
    SELECT DISTINCT request_id, w1, w2, k, CASE
        WHEN w2 IS NULL THEN 'no_second_word' WHEN k <= 0 THEN 'none_wanted'
        WHEN EXISTS (SELECT 1 FROM prefixes p WHERE p.w1 = q.w1 AND p.w2 = q.w2) THEN NULL
        WHEN EXISTS (SELECT 1 FROM prefixes p WHERE c1 = lower(trim(translate(q.w1, chr(8206) || chr(8207), ''), ' '))
                     AND c2 = lower(trim(translate(q.w2, chr(8206) || chr(8207), ''), ' '))) THEN 'spelling'
        ELSE 'unknown_prefix' END AS reason
    FROM prefix_requests q
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

EVALUATION_SQL = {
    "top_prefix_continuations": TOP_PREFIX_CONTINUATIONS_SQL,
}
