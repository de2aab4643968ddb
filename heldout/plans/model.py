"""The trigram model end to end: records to counts, counts to an ordered model.

The three steps of the batch design are kept as three functions with
a table between them (``counts``), so estimation can restart from saved counts
without reading the corpus again:

* :func:`count_trigrams` — records to per-trigram half counts ``r0, r1, r``;
* :func:`estimate` (in ``heldout.operators.estimation``) — counts to ``p``;
* :func:`rank_continuations` (in ``heldout.operators.ordering``) — the global
  order and each continuation's rank within its prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from heldout.operators.estimation import TRIGRAM, estimate, section_counts, total_counts
from heldout.operators.ordering import rank_continuations
from heldout.operators.records import (
    document_trigrams,
    filter_malformed,
    filter_stopwords,
    parse_records,
    random_split,
    split_corpus,
)
from heldout.operators.sizing import materialize

# Stop words used for document text: frequent function words of the document
# languages and the table bar.  Kept exactly as written; matching is case-sensitive.
DOCUMENT_STOP_WORDS = ["the", "of", "and", "to", "in", "a", "de", "la", "der", "die", "en", "|"]

CORPUS = ("corpus",)


def kept_records(lines: DataFrame, stop_words: DataFrame | Iterable[str],
                 by: Sequence[str] = CORPUS) -> DataFrame:
    """Parse raw lines, drop malformed ones and every trigram holding a stop word."""
    return filter_stopwords(filter_malformed(parse_records(lines)), stop_words, by)


def split_records(lines: DataFrame, stop_words: DataFrame | Iterable[str],
                  seed: int | Column = 42, by: Sequence[str] = CORPUS) -> DataFrame:
    """Kept records with their repeatable half."""
    return split_corpus(kept_records(lines, stop_words, by), seed)


def count_trigrams(records: DataFrame, by: Sequence[str] = CORPUS) -> DataFrame:
    """Per-trigram half counts ``r0, r1`` and total ``r``; zero totals dropped."""
    return total_counts(section_counts(records, by))


def model_from_counts(counts: DataFrame, by: Sequence[str] = CORPUS, n: int | None = None,
                      rank: str = "rank") -> DataFrame:
    """Estimate ``p`` for every counted trigram and rank each prefix's continuations."""
    return rank_continuations(estimate(counts, by, n), by, rank=rank)


def trigram_model(lines: DataFrame, stop_words: DataFrame | Iterable[str], seed: int = 42,
                  n: int | None = None, by: Sequence[str] = CORPUS,
                  coin_flip: bool = False) -> DataFrame:
    """Raw n-gram lines to the ranked model ``(by, w1, w2, w3, r, p, rank)``.

    Malformed lines and bad counts are left out without failing.  ``n`` fixes
    the corpus size instead of computing it.  ``coin_flip`` replaces the
    repeatable split by an unseeded coin flip per record.
    """
    kept = kept_records(lines, stop_words, by)
    records = random_split(kept) if coin_flip else split_corpus(kept, seed)
    counts = materialize(count_trigrams(records, by), "counts")
    return model_from_counts(counts, by, n)


def document_occurrences(docs: DataFrame, stop_words: Iterable[str] = DOCUMENT_STOP_WORDS,
                         seed: int = 42, by: Sequence[str] = ()) -> DataFrame:
    """Kept trigram occurrences of document text with their half.

    Records equal in trigram and year share a half, so splitting single
    occurrences gives the same half counts as splitting the grouped records,
    with one aggregation (and one shuffle) less.
    """
    occurrences = document_trigrams(docs, by=by)
    return split_corpus(filter_stopwords(occurrences, stop_words, by), seed)


def document_counts(docs: DataFrame, stop_words: Iterable[str] = DOCUMENT_STOP_WORDS,
                    seed: int = 42, by: Sequence[str] = ()) -> DataFrame:
    """The counts of the documents' kept trigrams, written down.

    They are sorted within each file, so that equal words lie side by side and
    take little room there and in the shuffle by prefix that ranks them.
    """
    counts = total_counts(section_counts(document_occurrences(docs, stop_words, seed, by), by, joined=True))
    return materialize(counts.sortWithinPartitions(*by, *TRIGRAM), "document-counts")


def documents_model(docs: DataFrame, stop_words: Iterable[str] = DOCUMENT_STOP_WORDS,
                    seed: int = 42, by: Sequence[str] = ()) -> DataFrame:
    """The ranked model of plain documents; ``by=("lang",)`` gives one model per language."""
    return model_from_counts(document_counts(docs, stop_words, seed, by), by)
