"""Order documents so that every stretch of the corpus holds its sources in target proportions.

Proportionate fair (Pfair) scheduling: each source's documents are cut into
blocks, and block ``j`` of a source with share ``w`` may start at slot
``floor(j / w)`` and must be placed before slot ``ceil((j + 1) / w)``.  Placing
the released block with the earliest deadline in every slot keeps each source
within less than one block of its share in every prefix.  Shares are whole
parts of a total, so the schedule repeats with that period: one period is
worked out once and all blocks take their slots from it.

The schedule has a lane for each of the ``LANES`` largest sources and one more
that all others share, in which their documents are shuffled together.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize

#: Longest period, and so the most rows of the broadcast schedule.
MAX_PERIOD = 20_000
#: Sources with a lane of their own.
LANES = 10_000


def fair_slots(parts: Mapping[Hashable, int]) -> list[tuple[Hashable, int, int]]:
    """``(source, block, slot)`` for one period: in each slot the released block with the earliest deadline."""
    period = sum(parts.values())
    if period > MAX_PERIOD or any(p < 1 for p in parts.values()):
        raise ValueError(f"parts must be positive and add up to at most {MAX_PERIOD}")
    sources = list(parts)
    waiting = [(0, i, 0) for i in range(len(sources))]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // parts[sources[i]]), i, block))
        _, i, block = heapq.heappop(ready)
        slots.append((sources[i], block, slot))
        heapq.heappush(waiting, ((block + 1) * period // parts[sources[i]], i, block + 1))
    return slots


def lanes_of(rows: DataFrame, parts: Mapping[str | None, int] | None, power: float = 0.7,
             total: int = 1000) -> list[tuple[str | None, int, int]]:
    """``(source, lane, parts)`` of the largest sources, and the lane of all others with the source None and the last number.

    ``rows`` has ``source`` and ``size``.  Without ``parts``, a lane's parts are
    proportional to its sources' sizes to a power under 1, which lifts small
    sources.  A source that ``parts`` leaves out gets one.  Reads ``LANES`` rows
    to the driver.
    """
    raised = F.pow(F.greatest(F.coalesce(F.sum("size"), F.lit(0)), F.lit(1)).cast("double"), F.lit(power))
    sources = materialize(rows.groupBy("source").agg(raised.alias("raised")), "sources")
    whole = sources.agg(F.count("*").alias("n"), F.sum("raised").alias("raised")).first()
    named = F.col("source").isin([s for s in parts or () if s is not None]) | F.lit(None in (parts or ())) & F.col("source").isNull()
    largest = sources.orderBy(F.desc(F.coalesce(named, F.lit(False))), F.desc("raised"), "source").limit(LANES).collect()
    largest.sort(key=lambda r: (r.source is not None, r.source))
    shares = [(r.source, r.raised) for r in largest]
    left = whole.n - len(largest)
    if parts is not None:
        wanted = [parts.get(source, 1) for source, _ in shares]
        wanted += [max(1, min(left, MAX_PERIOD - sum(wanted)))] * (left > 0)
    else:
        sizes = [share for _, share in shares] + [(whole.raised or 0) - sum(share for _, share in shares)] * (left > 0)
        wanted = [max(1, round(total * size / whole.raised)) for size in sizes]
    return [(source, lane, n) for lane, (source, n) in enumerate(zip([*(s for s, _ in shares), None], wanted, strict=False))]


def mixing_order(docs: DataFrame, parts: Mapping[str | None, int] | None = None, block_size: int = 1 << 16,
                 id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """A slot for every document; sorting by ``slot, place`` gives the mixed corpus.

    One row per document: ``doc_id``, ``source``, ``size``, ``block`` (number
    within its source), ``place`` (size of its source's documents before it),
    ``release``, ``deadline`` and ``slot``.  ``size`` defaults to the text's
    characters, null texts having none; a block is ``block_size`` of them and a
    document belongs to the block it begins in.  ``parts`` defaults to sizes
    raised to a power under 1; a source without parts gets one, and null is a
    source.  Sources that share a lane count as one, in blocks and places too.
    No document is dropped or repeated, repeated rows each keep a place, and
    when a source is used up, the others keep their order.  Within a lane the
    order is a fixed shuffle by id.
    """
    size = F.length(F.coalesce(F.col("text"), F.lit(""))) if size is None else size
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    spark, lanes = docs.sparkSession, lanes_of(rows, parts)
    period = sum(n for *_, n in lanes)
    own = lanes[:LANES]
    rows = (rows.join(F.broadcast(spark.createDataFrame([x[:2] for x in own], "of string, own_lane int")), F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "source", "size", F.coalesce("own_lane", F.lit(len(own))).alias("lane")))
    schedule = spark.createDataFrame(fair_slots({lane: n for _, lane, n in lanes}) if lanes else [], "of_lane int, turn long, first_slot long")

    # Running sizes in two steps, so that a large source is spread over many windows.
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("shuffled", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    before = F.coalesce(F.sum("total").over(Window.partitionBy("lane").orderBy("bucket")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy("lane", "bucket").agg(F.sum("size").alias("total")).select("lane", "bucket", before.alias("start"))
    inside = F.sum("size").over(Window.partitionBy("lane", "bucket").orderBy("shuffled", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.withColumn("inside", inside).join(starts, ["lane", "bucket"])
              .withColumn("place", F.col("start") + F.col("inside"))
              .withColumn("block", F.floor(F.col("place") / block_size)))
    shares = F.broadcast(spark.createDataFrame([x[1:] for x in lanes], "lane int, parts long"))
    return (placed.join(shares, "lane")
            .join(F.broadcast(schedule), (F.col("lane") == F.col("of_lane")) & (F.col("turn") == F.col("block") % F.col("parts")))
            .select("doc_id", "source", "size", "block", "place",
                    F.floor(F.col("block") * period / F.col("parts")).alias("release"),
                    F.ceil((F.col("block") + 1) * period / F.col("parts")).alias("deadline"),
                    (F.floor(F.col("block") / F.col("parts")) * period + F.col("first_slot")).alias("slot")))


def _places(docs: DataFrame, id_col: str, **options) -> DataFrame:
    """``(ordered_id, at)``: the first place of each id in the mixed order."""
    return (mixing_order(docs, id_col=id_col, **options).groupBy(F.col("doc_id").alias("ordered_id"))
            .agg(F.min(F.struct("slot", "source", "place")).alias("at")))


def with_places(rows: DataFrame, docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``rows`` made from ``docs``, with the ``slot`` and ``place`` of their document.

    Sorting by ``slot, place`` and the id gives the mixed order, however the rows are stored.
    """
    order = _places(docs, id_col, **options)
    return (rows.join(order, F.col(id_col).eqNullSafe(F.col("ordered_id")), "left")
            .select(*rows.columns, F.col("at.slot").alias("slot"), F.col("at.place").alias("place")))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """All documents, unchanged, written and read in mixed order.

    Rows repeated with the same id stand next to each other.
    """
    order = _places(docs, id_col, **options)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(F.struct("*").alias("row")).join(order, F.col(f"row.{id_col}").eqNullSafe(F.col("ordered_id")), "left")
            .repartitionByRange(partitions, "at", "ordered_id").sortWithinPartitions("at", "ordered_id")
            .select("row.*"))
