"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize


def written(links: DataFrame, name: str) -> DataFrame:
    """A narrow table at a step boundary, in an eighth of the usual partitions: its rows are a few ids."""
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(links.coalesce(max(1, partitions // 8)), name)


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, written down so that a hot node's join can be split."""
    return written(links.groupBy("a").agg(F.min("b").alias("low"))
                   .select(F.col("a").alias("node"), F.least("a", "low").alias("low")), "nearest")


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both), F.col("a") == F.col("node")).filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    joined = links.join(_nearest(links), F.col("a") == F.col("node"))
    return (joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` has two integer columns, ``a`` and ``b``; links of a node to
    itself and repeated links are ignored.  The component is its smallest
    node.  Two alternating steps re-link nodes towards smaller ones until every
    component is a star; each takes one aggregation and one join, and no node's
    neighbours are ever gathered in one place.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = written(links.distinct(), "links"), None
    while True:
        links = written(_attach_smaller(written(_attach_larger(links), "links")), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
