"""Reports of the training-data operators over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, applies one operator to the whole of
its table and returns a row per document, query or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.decontamination import contaminated_documents
from heldout.llm.exact_dedup import exact_duplicates
from heldout.llm.language import learn_languages, predict_languages
from heldout.llm.license_scan import scan_licenses
from heldout.llm.near_dedup import near_duplicates
from heldout.llm.sentencepiece_codec import encode_documents, load_codec
from heldout.llm.shipping import ship_package
from heldout.llm.source_mix import mixing_order
from heldout.llm.token_store import load_tokenizer, read_token_store, write_token_store
from heldout.llm.toxicity import learn_toxicity, toxicity_scores
from heldout.llm.vector_search import nearest_vectors
from heldout.operators.sizing import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; also sees to it that the workers can run this package."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in the given one of ``folds`` parts, dealt by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of texts that share 80 % of their word pairs."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~in_fold(2, 4)))
    return (predict_languages(docs, model)
            .select("doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score"))


def source_mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in a corpus that mixes its sources evenly."""
    return mixing_order(table(spark, data_dir, "documents"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return encode_documents(table(spark, data_dir, "documents"), load_codec(tokenizer_file("piece_bpe_32k.model")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = toxicity_scores(docs, learn_toxicity(docs, labels.filter(~in_fold(1, 3))))
    return scores.select("doc_id", in_fold(1, 3).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in a token store, read back from the written files."""
    path = scratch_path(spark, "token-store")
    write_token_store(table(spark, data_dir, "documents"), path, load_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    return read_token_store(spark, path, with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that lie in passages of benchmark items."""
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
