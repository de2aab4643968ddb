"""Column expressions shared by the operators.

Every function here returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters up to U+0020 (space, tab, CR, LF and other control characters):
# the set that Java's String.trim() removes from both ends of a count field.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A valid count: an optional plus sign followed by ASCII digits only.
_PLAIN_COUNT = r"^\+?[0-9]+\z"

# A probability text: optional minus, digits with an optional decimal point,
# optional exponent with optional sign.  Java's Double.toString output and
# plain decimals both match; 'NaN', '1,5E-7' and empty text do not.
_DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_tabs(c: str | Column) -> Column:
    """Remove trailing tab characters only (a CR before them is kept)."""
    return F.rtrim(col_of(c), F.lit("\t"))


def tab_fields(value: str | Column) -> Column:
    """Split a line into tab-separated fields, as Java's split drops trailing empties."""
    return F.split(strip_trailing_tabs(value), "\t", -1)


def space_tokens(field: str | Column) -> Column:
    """Split an n-gram field on single spaces after removing trailing spaces.

    Leading and doubled spaces give empty tokens, which are kept.
    """
    return F.split(F.rtrim(col_of(field)), " ", -1)


def strict_count(field: str | Column) -> Column:
    """Parse a count: plain non-negative integer up to 2^63 - 1, else null.

    Control characters and spaces around the digits are ignored; a sign other
    than '+', a decimal point, an exponent, hex or non-ASCII digits give null.
    """
    trimmed = F.regexp_replace(col_of(field), _EDGE_CONTROL, "")
    return F.when(trimmed.rlike(_PLAIN_COUNT), trimmed.try_cast("bigint"))


def decimal_probability(field: str | Column) -> Column:
    """Parse a probability text into a finite double, or null if it is not a number."""
    text = col_of(field)
    value = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def corpus_of(path: str | Column) -> Column:
    """The path segment after 'corpus/' in a source file name (null when absent)."""
    return F.nullif(F.regexp_extract(col_of(path), r"corpus/([^/]+)", 1), F.lit(""))


def half_of(w1: str | Column, w2: str | Column, w3: str | Column,
            year: str | Column, seed: int | Column = 42) -> Column:
    """Repeatable half (0 or 1) of a record.

    The key is 'seed|w1 w2 w3|year' in UTF-8; the half is the first eight hex
    digits of its MD5, read as an unsigned number, modulo 2.  The value depends
    only on the record, never on partitioning, order or run.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else col_of(seed).cast("string")
    key = F.concat(seed_col, F.lit("|"), col_of(w1), F.lit(" "), col_of(w2),
                   F.lit(" "), col_of(w3), F.lit("|"), col_of(year))
    first_32_bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (first_32_bits % 2).cast("int")


def joined_words(*words: str) -> Column:
    """Words without spaces as one string: as a grouping key it takes far less memory and shuffle than several columns."""
    return F.concat_ws(" ", *words)


def with_words(rows: DataFrame, joined: str, *names: str) -> DataFrame:
    """``rows`` with the words of :func:`joined_words` as columns of these names; each string is split once."""
    split = rows.withColumn(joined, F.split(joined, " ", -1))
    return split.select("*", *[F.get(joined, F.lit(i)).alias(name) for i, name in enumerate(names)])


def java_double_text(p: str | Column) -> Column:
    """A double as Java prints it ('2.5E-7', '0.001', '0.0'); Spark's cast matches."""
    return col_of(p).cast("string")


def utf16_sort_key(word: str | Column) -> Column:
    """Binary key whose byte order equals Java's String.compareTo (UTF-16 units)."""
    return F.encode(col_of(word), "UTF-16BE")
