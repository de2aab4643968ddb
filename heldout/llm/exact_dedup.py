"""Exact duplicates: documents whose whole texts are equal but for the case of A-Z.

Texts are combined in three steps, each of which compares full content: first
within every input partition, then within salted digest groups, and last the
winners of the salts of one digest.  Only digests with more rows than an
average shuffle partition are salted; there are fewer of them than partitions,
which bounds the table of hot digests that is broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize


def normalised_text(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _split_by_heat(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary digests, and rows of hot digests with the ``salts`` to spread them over."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = rows.count() // partitions + 1
    hot = (rows.groupBy("digest").agg(F.count("*").alias("rows")).filter(F.col("rows") > share)
           .select("digest", F.ceil(F.col("rows") / share).cast("int").alias("salts")))
    hot = materialize(hot, "hot-digests")
    return (rows.join(F.broadcast(hot), "digest", "left_anti"),
            rows.join(F.broadcast(hot), "digest"))


def _keyed(docs: DataFrame, id_col: str, text_col: str, carried: Column) -> DataFrame:
    content = normalised_text(F.col(text_col))
    return docs.select(F.col(id_col).alias("id"), content.alias("content"),
                       F.sha2(content, 256).alias("digest"), carried.alias("carried"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and say which document of each group stays.

    One row per document: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Null
    texts are equal to empty ones.  A row that occurs twice with the same id
    counts twice and gives two equal rows.  A null id is smaller than all others.
    """
    ordinary, hot = _split_by_heat(_keyed(docs, id_col, text_col, F.lit(None)))
    members = (F.max("id").alias("keep_id"), F.count("*").alias("group_size"),
               F.collect_list(F.struct("id")).alias("ids"))  # a bare null would be skipped
    whole = ordinary.groupBy("digest", "content").agg(*members)
    # A salted list holds at most about an average partition's share of the rows.
    salted = (hot.withColumn("salt", F.pmod(F.xxhash64("id"), F.col("salts")))
              .groupBy("digest", "salt", "content").agg(*members))
    salted = materialize(salted, "salted-texts")
    winners = (salted.groupBy("digest", "content")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
               .withColumnsRenamed({"digest": "d", "content": "c"}))
    combined = (salted.drop("keep_id", "group_size")
                .join(winners, (F.col("digest") == F.col("d")) & (F.col("content") == F.col("c"))))
    columns = ("digest", "keep_id", "group_size", "ids")
    return (whole.select(*columns).unionByName(combined.select(*columns))
            .select(F.explode("ids").alias("member"), "keep_id", "group_size", "digest")
            .withColumn("doc_id", F.col("member.id"))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the largest id of each group of equal texts, all columns unchanged.

    Rows repeated with the same id and text leave one row.  A null id is smaller than all others.
    """
    ordinary, hot = _split_by_heat(_keyed(docs, id_col, text_col, F.struct(F.col("*"))))
    latest = (F.max_by("carried", F.struct("id")).alias("carried"), F.max("id").alias("id"))
    salted = (hot.withColumn("salt", F.pmod(F.xxhash64("id"), F.col("salts")))
              .groupBy("digest", "salt", "content").agg(*latest))
    return (ordinary.groupBy("digest", "content").agg(*latest).select("carried")
            .unionByName(salted.groupBy("digest", "content").agg(*latest).select("carried"))
            .select("carried.*"))
