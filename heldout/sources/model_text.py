"""Model text files: lines of ``w1 w2 w3 TAB p``.

Reading tolerates tokens after the third word (such as a trailing ``1``) and
reports lines that cannot be read.  Writing uses the text writer, not the CSV
writer, so words are never quoted or trimmed, and ``p`` keeps Java's double
text (``2.5E-7``, ``0.001``, ``0.0``).
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions.columns import decimal_probability, java_double_text
from heldout.operators.ordering import model_order
from heldout.operators.sizing import materialize, small_enough_to_broadcast

NO_TAB = "no_tab"
TOO_FEW_WORDS = "too_few_words"
BAD_P = "bad_p"
OUT_OF_RANGE = "out_of_range"


def _model_parts(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("value"), "\t", -1)
    tokens = F.split(F.get(fields, 0), " ", -1)
    return lines.select("*", F.size(fields).alias("_nf"), tokens.alias("_tok"),
                        decimal_probability(F.get(fields, 1)).alias("_p"))


def scan_model_tsv(lines: DataFrame) -> DataFrame:
    """Typed rows ``(line_id, w1, w2, w3, p)`` of the readable model lines.

    A readable line has a tab, at least three space-separated words before it
    and a finite decimal number after it.  Repeated lines each give a row;
    ``-1.0`` and ``0.0`` are kept as stored.
    """
    parts = _model_parts(lines)
    ok = (F.col("_nf") >= 2) & (F.size("_tok") >= 3) & F.col("_p").isNotNull()
    return parts.where(ok).select(
        "line_id", F.get("_tok", 0).alias("w1"), F.get("_tok", 1).alias("w2"),
        F.get("_tok", 2).alias("w3"), F.col("_p").alias("p"))


def bad_model_lines(lines: DataFrame) -> DataFrame:
    """Model lines that fail, with the first reason.

    ``no_tab``, ``too_few_words``, ``bad_p`` (not a finite number) or
    ``out_of_range`` (``p < 0`` or ``p > 1``, such as the ``-1.0`` sentinel).
    """
    parts = _model_parts(lines)
    reason = (F.when(F.col("_nf") < 2, F.lit(NO_TAB))
              .when(F.size("_tok") < 3, F.lit(TOO_FEW_WORDS))
              .when(F.col("_p").isNull(), F.lit(BAD_P))
              .when((F.col("_p") < 0) | (F.col("_p") > 1), F.lit(OUT_OF_RANGE)))
    return (parts.select("line_id", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """Read model text files into ``(line_id, w1, w2, w3, p)``.

    ``line_id`` identifies a line within this read only.
    """
    lines = spark.read.text(path).withColumn("line_id", F.monotonically_increasing_id())
    return scan_model_tsv(lines)


def model_line(df: DataFrame) -> F.Column:
    """``w1 w2 w3 TAB p`` with ``p`` in Java's double text."""
    return F.concat(F.concat_ws(" ", "w1", "w2", "w3"), F.lit("\t"), java_double_text("p"))


def write_model_text(model: DataFrame, path: str, single_file: bool = True,
                     by: Sequence[str] = (), mode: str = "errorifexists",
                     parts: int | None = None) -> None:
    """Write the model in model order as ``w1 w2 w3 TAB p`` lines.

    With ``single_file`` one task sorts and writes all rows, spilling to disk as
    needed: one file, or one file per ``by`` group in a ``col=value`` folder.
    This suits models that one reader takes as a whole.  Otherwise the rows go to ``parts`` range partitions (default: the
    shuffle partition count), each written as its own part file, so reading
    the part files in name order gives the global order.  The target must not
    exist unless ``mode`` says otherwise.
    """
    if single_file and by:
        # The file writer would re-sort a partitioned write by the group
        # columns and lose the order inside each file, so every group is
        # written on its own.  There is one row per group here (corpora or
        # languages), not one per trigram.
        for group in model.select(*by).distinct().collect():
            cond = F.lit(True)
            for c in by:
                cond = cond & F.col(c).eqNullSafe(F.lit(group[c]))
            folder = "/".join(f"{c}={_folder_value(group[c])}" for c in by)
            write_model_text(model.where(cond).drop(*by), f"{path.rstrip('/')}/{folder}",
                             single_file=True, mode=mode)
        return
    order = [k.column() for k in model_order(by)]
    if single_file:
        ordered = model.repartition(1).sortWithinPartitions(*order)
    else:
        if parts is None:
            parts = int(model.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = model.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    lines = ordered.select(*by, model_line(ordered).alias("value"))
    writer = lines.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def _folder_value(value) -> str:
    """A group value as a folder name, escaped like Spark's partition folders."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return quote(str(value), safe=" ")


#: Splits of text files whose table may be broadcast: some hundred bytes each, for up to about 100 TB of text.
MOST_SPLITS = 1_000_000


def read_back_lines(spark: SparkSession, path: str, by: Sequence[str] = (),
                    per_file: bool = False) -> DataFrame:
    """Lines of text files with their 1-based position in file-name order.

    ``line_no`` counts within each ``by`` folder over the concatenation of its
    files in file-name order, or within each file with ``per_file`` (the file
    then appears as ``_path``).  Positions come from each file split's byte
    offset, so large files read in several splits number correctly.
    """
    raw = (spark.read.text(path)
           .select(*by, "value",
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid")))
    # One row per file split.
    chunk_keys = [*by, "_path", "_block"]
    chunks = raw.groupBy(*chunk_keys).agg(F.count(F.lit(1)).alias("_lines"),
                                          F.min("_mid").alias("_first_mid"))
    groups = [*by, "_path"] if per_file else list(by)
    order = [F.col("_path"), F.col("_block")]
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    chunks = chunks.withColumn(
        "_before", F.coalesce(F.sum("_lines").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # Only the table of splits moves: it is written first, so that its size is known, and then broadcast.
    chunks = materialize(chunks.select(*chunk_keys, "_first_mid", "_before"), "splits")
    joined = raw.join(small_enough_to_broadcast(chunks, MOST_SPLITS), chunk_keys, "inner")
    line_no = F.col("_before") + F.col("_mid") - F.col("_first_mid") + 1
    keep = ["_path"] if per_file else []
    return joined.select(*by, *keep, line_no.cast("bigint").alias("line_no"), "value")
