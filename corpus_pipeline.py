"""Turn raw documents into a mixed, de-duplicated corpus of token ids.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
works on all documents that the step before it kept; all but the last return
the columns of ``docs`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.llm.exact_dedup import drop_exact_duplicates
from heldout.llm.language import drop_undetermined, learn_languages
from heldout.llm.near_dedup import drop_near_duplicates
from heldout.llm.queries import table, tokenizer_file
from heldout.llm.sentencepiece_codec import encode_documents, load_codec
from heldout.llm.source_mix import mixed, with_places
from heldout.operators.sizing import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter."""
    return drop_undetermined(docs, learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, whatever the case of A-Z."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources alternate by their target weights."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids; sorting by ``slot, place, doc_id`` gives the mixed order."""
    return with_places(encode_documents(docs, load_codec(tokenizer_file("piece_bpe_32k.model"))), docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus in ``data_dir``; every stage's documents are written before the next reads them."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
