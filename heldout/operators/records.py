"""From raw n-gram lines (or documents) to split trigram records.

Each function is a ``DataFrame -> DataFrame`` step that can be chained with
``DataFrame.transform``.  All work is done by Spark built-ins; nothing here
collects data or calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.columns import (
    corpus_of,
    half_of,
    joined_words,
    space_tokens,
    strict_count,
    tab_fields,
    with_words,
)
from heldout.operators.sizing import spread_before_growth

# Reasons a raw line cannot become a record, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
TOO_FEW_WORDS = "too_few_words"
BAD_COUNT = "bad_count"


def _parsed_parts(lines: DataFrame) -> DataFrame:
    """Lines with their tab fields, n-gram tokens and strict count.

    The tab fields come out of a one-row generator: filters on the parsed
    values (well formed, valid count) then stay above it, instead of being
    pushed down and re-splitting every line once per condition.
    """
    split = lines.select("*", F.explode(F.array(tab_fields("value"))).alias("_fields"))
    return split.select("*", space_tokens(F.get(F.col("_fields"), 0)).alias("_tokens"),
                        strict_count(F.get(F.col("_fields"), 2)).alias("_count"))


def parse_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each raw line into corpus, three words, year and count.

    ``lines`` has ``line_id``, ``source_file`` and ``value``
    (``ngram TAB year TAB occurrences [TAB pages TAB books]``).  A line is well
    formed when it has at least three tab fields and its n-gram at least three
    space-separated tokens; extra tokens and fields are ignored.  A count that
    is not a plain non-negative integer is null (a bad count).  Words, year and
    count are null for lines that are not well formed.  ``keep`` names further
    columns of ``lines`` to carry along.
    """
    parts = _parsed_parts(lines)
    ok = (F.size("_fields") >= 3) & (F.size("_tokens") >= 3)
    return parts.select(
        "line_id",
        *keep,
        corpus_of("source_file").alias("corpus"),
        F.when(ok, F.get("_tokens", 0)).alias("w1"),
        F.when(ok, F.get("_tokens", 1)).alias("w2"),
        F.when(ok, F.get("_tokens", 2)).alias("w3"),
        F.when(ok, F.get("_fields", 1)).alias("year"),
        F.when(ok, F.col("_count")).alias("occurrences"),
        ok.alias("well_formed"),
    )


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Keep well-formed records; bad counts, zero counts and 4-grams stay."""
    return parsed.where("well_formed").drop("well_formed")


def bad_line_reasons(lines: DataFrame) -> DataFrame:
    """Every line that cannot become a record, with the first reason it fails.

    Reasons are ``too_few_fields``, ``too_few_words`` and ``bad_count``.  Usable
    lines (zero counts, 4-grams, odd years, stop-word lines) are not listed.
    """
    parts = _parsed_parts(lines)
    reason = (
        F.when(F.size("_fields") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.size("_tokens") < 3, F.lit(TOO_FEW_WORDS))
        .when(F.col("_count").isNull(), F.lit(BAD_COUNT))
    )
    return (parts.select("line_id", "source_file", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _stop_list(stop_words: DataFrame | Iterable[str], by: Sequence[str]) -> DataFrame | list[str]:
    if isinstance(stop_words, DataFrame):
        return stop_words.select(*by, "word").distinct()
    return sorted(set(stop_words))


def filter_stopwords(records: DataFrame, stop_words: DataFrame | Iterable[str],
                     by: Sequence[str] = ("corpus",)) -> DataFrame:
    """Drop every record whose w1, w2 or w3 equals a stop word of its group.

    ``stop_words`` is either a Python collection (applied to every record) or
    a DataFrame with ``word`` and the ``by`` columns, matched per group.
    Comparison is exact: no trimming or case folding.  The whole record goes;
    words are never cut out of a trigram.
    """
    words = _stop_list(stop_words, by)
    if isinstance(words, list):
        if not words:
            return records
        hit = F.col("w1").isin(words) | F.col("w2").isin(words) | F.col("w3").isin(words)
        return records.where(~hit)
    # The stop list is a small dimension table read from files, so the planner
    # knows its size and broadcasts it under the broadcast threshold: the
    # record side is then never shuffled, and its hot keys never meet in one
    # task.  A stop list above the threshold gets a sort-merge anti-join.
    kept = records
    for w in ("w1", "w2", "w3"):
        cond = [kept[c].eqNullSafe(words[c]) for c in by] + [kept[w] == words["word"]]
        kept = kept.join(words, on=cond, how="left_anti")
    return kept


def mark_stopwords(records: DataFrame, stop_words: DataFrame, by: Sequence[str] = ("corpus",),
                   flag: str = "has_stop_word") -> DataFrame:
    """Add ``flag``: true when w1, w2 or w3 equals a stop word of the record's group.

    The same exact comparison as :func:`filter_stopwords`, kept as a column
    so one pass can count records with and without stop words.  The distinct
    stop list is small and read from files, so the planner broadcasts it.
    """
    words = _stop_list(stop_words, by)
    marked = records
    for i, w in enumerate(("w1", "w2", "w3")):
        hit = words.select(*[F.col(c).alias(f"_s_{c}") for c in by], F.col("word").alias("_s_word"),
                           F.lit(True).alias(f"_hit{i}"))
        cond = [marked[c].eqNullSafe(hit[f"_s_{c}"]) for c in by] + [marked[w] == hit["_s_word"]]
        marked = marked.join(hit, on=cond, how="left").drop(*[f"_s_{c}" for c in by], "_s_word")
    hits = [F.coalesce(F.col(f"_hit{i}"), F.lit(False)) for i in range(3)]
    return marked.withColumn(flag, hits[0] | hits[1] | hits[2]).drop("_hit0", "_hit1", "_hit2")


def split_corpus(records: DataFrame, seed: int | Column = 42) -> DataFrame:
    """Send each record, with its whole count, repeatably to half 0 or 1."""
    return records.withColumn("section", half_of("w1", "w2", "w3", "year", seed))


def random_split(records: DataFrame) -> DataFrame:
    """Send each record to a half by an unseeded coin flip.

    The result changes from run to run and with partitioning.
    """
    return records.withColumn("section", F.round(F.rand()).cast("int"))


def document_trigrams(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      by: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """One row per trigram occurrence in document text, with ``occurrences = 1``.

    Text is split on runs of space, tab, CR and LF; empty tokens are dropped
    and everything else is kept as is.  Every three adjacent tokens form one
    occurrence (so ``k`` tokens give ``k - 2``); ``year = 2000 + id % 20``.
    """
    # A document file is often one row group, and its trigrams take some thirty
    # times its size: every core gets a share of the text, and none too much.
    docs = spread_before_growth(docs, min_partitions)
    tokens = F.filter(F.split(F.col(text_col), r"[ \t\n\r]+"), lambda t: t != F.lit(""))
    tokenized = docs.select(
        *by,
        (F.lit(2000) + F.col(id_col) % 20).cast("string").alias("year"),
        tokens.alias("_tokens"),
    ).where(F.size("_tokens") >= 3)
    n = F.size("_tokens") - 2
    shifted = F.arrays_zip(F.slice("_tokens", 1, n).alias("w1"),
                           F.slice("_tokens", 2, n).alias("w2"),
                           F.slice("_tokens", 3, n).alias("w3"))
    return (tokenized.select(*by, "year", F.inline(shifted))
            .withColumn("occurrences", F.lit(1).cast("bigint")))


def text_to_ngrams(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   by: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """Trigram count records per year from document text.

    One row per ``by`` group, trigram and year, with the number of its
    occurrences over all documents (see :func:`document_trigrams`).
    """
    occurrences = document_trigrams(docs, text_col, id_col, by, min_partitions)
    # Tokens hold no spaces.  The year goes last, where a missing one (of a document without an id) leaves no trace.
    names = ["w1", "w2", "w3", "year"]
    joined = occurrences.select(*by, joined_words(*names).alias("_joined"))
    counts = joined.groupBy(*by, "_joined").agg(F.count(F.lit(1)).alias("occurrences"))
    return with_words(counts, "_joined", *names).select(*by, *names, "occurrences")
