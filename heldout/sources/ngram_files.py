"""Raw n-gram lines from the corpus' delivery formats.

Both readers return rows that the parsing step takes as input; nothing is
parsed, filtered or deduplicated here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heldout.sources.model_text import read_back_lines

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Fully qualified names of the data files under ``path`` (a file, folder or glob)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    found: list[str] = []
    pending = list(fs.globStatus(hpath) or [])
    while pending:
        status = pending.pop()
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            found.append(status.getPath().toString())
    return sorted(found)


def scan_ngram_sequencefile(spark: SparkSession, path: str | Sequence[str], base: str | None = None) -> DataFrame:
    """Read Hadoop SequenceFiles of ``(record number, Text line)`` pairs.

    ``path`` is a file, folder or glob, or a list of files from ``list_files``.
    ``line_id`` is the record key (a ``LongWritable`` or ``IntWritable``),
    ``value`` the text exactly as stored, and ``source_file`` the file the
    record came from, relative to ``base`` when given.  The SequenceFile API is
    RDD-only, so records pass through Python once here; convert a large corpus
    to Parquet once and read that afterwards.  All files are read as one data
    set, however many there are; listing them is metadata work.
    """
    files = list_files(spark, path) if isinstance(path, str) else path
    if not files:
        return spark.createDataFrame([], LINE_SCHEMA)
    # The reader takes globs joined by commas; it leaves commas inside braces alone.
    names = ",".join(re.sub(r"([\\{}\[\]*?])", r"\\\1", name).replace(",", r"{\,}") for name in files)
    pairs = spark.sparkContext.sequenceFile(names).map(lambda pair: (int(pair[0]), pair[1]))
    rows = spark.createDataFrame(pairs, "line_id long, value string")
    return rows.select("line_id", _relative(spark, F.input_file_name(), base).alias("source_file"), "value")


def _relative(spark: SparkSession, name: Column, base: str | None) -> Column:
    """A file's name below ``base``, or the full name without one."""
    if base is None:
        return name
    qualified = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = qualified.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # File names may start with file:/ or file:///.
    prefix = re.sub(r"^(\w+):/+", r"\1:/", fs.makeQualified(qualified).toString().rstrip("/") + "/")
    short = F.regexp_replace(name, r"^(\w+):/{3}", "$1:/")
    return F.when(short.startswith(prefix), F.substring(short, len(prefix) + 1, 1 << 30)).otherwise(name)


def scan_ngram_text(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read plain-text n-gram files: one row per line with its 1-based ``line_no``.

    Lines end at LF, CR LF or a lone CR; the line end is not part of
    ``value``.  ``source_file`` is the file name relative to ``base`` (or the
    full name without it); ``line_no`` counts within each file.
    """
    lines = read_back_lines(spark, path, by=(), per_file=True)
    # File paths come back as URIs; decode them to plain path names, where a plus is a plus.
    name = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(_relative(spark, name, base).alias("source_file"), "line_no", "value")
