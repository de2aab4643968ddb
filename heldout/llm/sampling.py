"""Bounded samples of labelled rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_of_each(rows: DataFrame, group: str, id_col: str, n: int, groups: int) -> DataFrame:
    """The ids and groups of at most ``n`` rows of each of the ``groups`` largest groups, drawn by a hash of the id.

    The draw first thins every group to about twice ``n`` rows where they are
    read, so that no task ranks more, however large a group is.
    """
    sizes = rows.groupBy(F.col(group).alias("of")).agg(F.count("*").alias("size")).orderBy(F.desc("size"), "of").limit(groups)
    drawn = F.pmod(F.xxhash64(id_col), F.col("size"))
    thinned = (rows.select(id_col, group).join(F.broadcast(sizes), F.col(group) == F.col("of"))
               .withColumn("drawn", drawn).filter(F.col("drawn") < 2 * n))
    place = F.row_number().over(Window.partitionBy(group).orderBy("drawn", id_col))
    return thinned.withColumn("place", place).filter(F.col("place") <= n).select(id_col, group)
