"""Near duplicates: documents whose word shingle sets overlap by a given share.

MinHash with tensored banding.  Each document gets a few small hash
collections; the keys of its many tables are all pairs of collections, so the
number of minhashes computed grows with the square root of the number of
tables.  Documents with equal shingle sets are put together first, and every
link is confirmed on the full shingle sets.  Documents are first compared with
the smallest one of each table bucket, which joins most groups.  Where a bucket
still holds several groups, its documents are open, and all pairs of open
documents are decided by their rarest shingles: sets that overlap enough have a
common one among those.  So pages of one template that are just not alike
enough do not meet, as what is common to them is not rare.

With the standard 12 collections of 3 minhashes there are 66 tables of 6, and
two documents at a similarity of exactly 0.8 share a bucket with a probability
of 0.997 (0.99999 at 0.9).  Every pair that shares a bucket is decided.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.llm.components import connected_components, written
from heldout.llm.shingles import mix, shingle_sets
from heldout.llm.sieve import rows_that_may_match, rows_without
from heldout.operators.sizing import materialize

COLLECTIONS = 12
HASHES = 3
_BANDS = [f"band{i}" for i in range(COLLECTIONS)]
_TABLES = list(combinations(range(COLLECTIONS), 2))
#: Words of 64 bits in a set's sketch.
SKETCH = 16
_SKETCH = [f"sketch{i}" for i in range(SKETCH)]
#: Rows whose texts are hashed at once: Python's copies and the hashes take several times the memory of the texts.
ROWS = 512
#: Places in which shingles are counted to tell rare from common ones.
COUNTED_LOG2 = 18
#: About so many open documents are offered to all others first, and each time so many times more.
FIRST_OFFERED = 64
OFFERED_GROWTH = 4
_SIGNATURE_SCHEMA = ", ".join(["id long", "n_shingles long", "set1 long", "set2 long", *(f"{b} long" for b in _BANDS)])


def signatures_of(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set, two digests of the whole set and one hash for each collection of minhashes."""
    seeds = mix(np.arange(1, COLLECTIONS * HASHES + 3, dtype=np.uint64))
    columns = [np.add.reduceat(mix(hashes ^ seed), starts) for seed in seeds[:2]]
    for first in range(2, len(seeds), HASHES):
        band = np.zeros(len(starts), np.uint64)
        for seed in seeds[first:first + HASHES]:
            lowest = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), starts)
            band = mix(band + mix(lowest))
        columns.append(band)
    return np.stack(columns)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """One row per document; the hashes of a document without words are 0."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, ROWS):
            ids = batch.column(0)
            for first, hashes, bounds in shingle_sets(batch.column(1).to_pylist(), width):
                sizes = np.diff(bounds)
                values = np.zeros((2 + COLLECTIONS, len(sizes)), np.uint64)
                if len(hashes):
                    values[:, sizes > 0] = signatures_of(hashes, bounds[:-1][sizes > 0])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sizes)), pa.array(sizes), *map(pa.array, values.view(np.int64))],
                    names=["id", "n_shingles", "set1", "set2", *_BANDS])

    return docs.mapInArrow(sign, _SIGNATURE_SCHEMA)


def _members(sets: DataFrame) -> DataFrame:
    """``(key, id, b)``: the documents of every bucket that has several, and the smallest of them."""
    keys = sets.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(i * COLLECTIONS + j), _BANDS[i], _BANDS[j]) for i, j in _TABLES])).alias("key"))
    shared = materialize(keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n"))
                         .filter("n > 1").select("key", "b"), "buckets")
    return materialize(keys.join(shared, "key").select("key", "id", "b"), "members")


def _candidates(members: DataFrame) -> DataFrame:
    """``(a, b, tables)``: document ``a``, the smallest document ``b`` of a bucket it is in, how often."""
    found = members.filter("id <> b").groupBy("id", "b").agg(F.count("*").alias("tables"))
    return materialize(found.withColumnRenamed("id", "a"), "candidates")


def sketches_of(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set, one bit for each of ``64 * SKETCH`` places: whether an odd number of its hashes falls there.

    Two sketches differ in at most as many bits as there are hashes in only one of the sets.
    """
    place = mix(hashes)
    word, bit = (place >> np.uint64(6)) % np.uint64(SKETCH), np.uint64(1) << (place & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), starts) for w in range(SKETCH)])


def _counted_places(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - COUNTED_LOG2)).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall in each counted place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_LOG2, np.int64)
        for batch in in_parts(batches, ROWS):
            for _, hashes, _ in shingle_sets(batch.column(0).to_pylist(), width):
                total += np.bincount(_counted_places(hashes), minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << COUNTED_LOG2, np.int64)
    out[counts["place"]] = counts["n"]
    return out


def rarest_first(hashes: np.ndarray, bounds: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, and where each set's begin: so many that any set which overlaps enough has one of them."""
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, frequencies[_counted_places(hashes)], rows))
    looked_at = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
    first = np.arange(len(rows)) - bounds[rows] < looked_at[rows]
    return hashes[order][first], np.concatenate(([0], np.cumsum(looked_at)))


def _open_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(id, n, shingles, sketch0, ...)``: the size, the rarest shingles and the sketch of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, ROWS):
            for first, hashes, bounds in shingle_sets(batch.column(1).to_pylist(), width):
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    bounds = np.append(bounds[filled], len(hashes))
                    rarest, starts = rarest_first(hashes, bounds, shared.value, percent)
                    words = sketches_of(hashes, bounds[:-1]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + filled)), pa.array(np.diff(bounds)),
                         pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(rarest.view(np.int64))), *map(pa.array, words)],
                        names=["id", "n", "shingles", *_SKETCH])

    return docs.mapInArrow(rare, ", ".join(["id long, n long, shingles array<long>", *(f"{c} long" for c in _SKETCH)]))


def _alike(sets: DataFrame, offered: Column, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets in different components that may overlap by ``percent``, where the smaller one is ``offered``."""
    rows = sets.select("id", "component", "n", *_SKETCH, F.posexplode("shingles").alias("place", "shingle"))

    def least(sizes: Column) -> Column:
        """Common shingles that two sets need, given the sum of their sizes."""
        return F.floor((sizes * percent + 99 + percent) / (100 + percent))  # rounded up

    # The larger set looks for the smaller one, which has to offer fewer shingles.  Sets overlap enough
    # exactly if the shingles in only one of them, of which sketches show some, are at most a share of both sizes.
    x, y = rows.alias("x"), rows.filter(offered & (F.col("place") <= F.col("n") - least(2 * F.col("n")))).alias("y")
    larger, smaller = F.col("x.n"), F.col("y.n")
    apart = reduce(add, [F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _SKETCH])
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & ((larger > smaller) | (larger == smaller) & (F.col("x.id") > F.col("y.id"))) & (100 * smaller >= percent * larger)
                   & (F.least(larger - F.col("x.place"), smaller - F.col("y.place")) >= least(larger + smaller))
                   & (apart * (100 + percent) <= (larger + smaller) * (100 - percent)))
    return written(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "undecided-pairs")


def _joined_by(links: DataFrame, components: DataFrame) -> DataFrame:
    """``components``, each ``(id, component)``, after ``links`` between their documents joined some."""
    ends = links.join(components.toDF("a", "from"), "a").join(components.toDF("b", "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    joined = connected_components(ends).toDF("component", "onto")
    return written(components.join(joined, "component", "left").select("id", F.coalesce("onto", "component").alias("component")), "components")


def _undecided(members: DataFrame, groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of open documents that may overlap by ``percent``, enough to join all groups that belong together.

    Of a large group's many links to a document one is enough.  So a few
    documents are offered to all others first, then ever more of the rest, and
    groups that confirmed links have joined by then do not meet again.  Every
    document is offered once.  Of all pairs but the last offer's, only the confirmed ones are returned.
    """
    grouped = (members.join(groups.toDF("id", "component"), "id", "left")
               .select("key", "id", F.coalesce("component", "id").alias("component")))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    components = written(grouped.join(mixed, "key").select("id", "component").distinct(), "open-documents")
    ids = components.select("id")
    docs = materialize(rows_that_may_match(docs, "id", ids).join(ids, "id", "left_semi"), "open-texts")
    sets = materialize(_open_sets(docs, width, percent), "open-sets")
    share, count, place, found = 1, components.count(), F.xxhash64("id"), []
    while share * FIRST_OFFERED < count:
        share *= OFFERED_GROWTH
    offered = place % share == 0
    while True:
        pairs = _alike(sets.join(components, "id"), offered, percent)
        if share == 1:
            return reduce(DataFrame.unionByName, found, pairs)
        found.append(written(_confirmed(pairs, docs, width, percent), "late-links"))
        if not found[-1].isEmpty():
            components = _joined_by(found[-1], components)
        offered = (place % share != 0) & (place % (share // OFFERED_GROWTH) == 0)
        share //= OFFERED_GROWTH


def _followed(links: DataFrame) -> DataFrame:
    """Each document's link replaced by the link of the document it leads to, if that has one."""
    onward = links.toDF("b", "next")
    return links.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b"))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets overlap by ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, ROWS):
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            place = {text: i for i, text in enumerate(dict.fromkeys(right))}
            sets: dict[int, np.ndarray] = {}
            for first, hashes, bounds in shingle_sets(list(place), width):
                for i in range(len(bounds) - 1):
                    sets[first + i] = hashes[bounds[i]:bounds[i + 1]]
            keep = np.zeros(len(left), bool)
            for first, hashes, bounds in shingle_sets(left, width):
                for i in range(len(bounds) - 1):
                    mine, other = hashes[bounds[i]:bounds[i + 1]], sets[place[right[first + i]]]
                    if len(other):
                        at = np.minimum(np.searchsorted(other, mine), len(other) - 1)
                        both = int(np.count_nonzero(other[at] == mine))
                        keep[first + i] = 100 * both >= percent * (len(mine) + len(other) - both) and both
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    texts = rows_that_may_match(docs, "id", pairs.select(F.explode(F.array("a", "b")).alias("id")))
    joined = (pairs.select("a", "b")
              .join(texts.toDF("a", "text_a"), "a")
              .join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b"))
    return joined.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Put documents linked by near-equal texts into components.

    Two documents are linked when the common shingles of ``width`` words are at
    least ``percent`` per cent of all their shingles.  One row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest linked document,
    directly or through others) and ``kept``.  Texts that are null, empty or
    without words have no shingles and stay on their own.  Repeated rows each
    get a row, with the component of their id; a row without an id is never
    kept, as its ``kept`` is null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signatures(docs, width), "signatures")
    # Equal sets have equal digests and bands; their smallest document stands for them.
    classes = written(signed.filter("n_shingles > 0").groupBy("set1", "set2", *_BANDS)
                      .agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles")), "classes")
    members = _members(classes)
    candidates = _candidates(members)
    # First each document's most promising link, then all that still join different groups.
    best = candidates.groupBy("a").agg(F.max(F.struct("tables", "b")).alias("best")).select("a", "best.b")
    links = written(_confirmed(best, docs, width, percent), "links")
    groups = written(_followed(_followed(links)), "groups")
    open_links = written(candidates
                         .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
                         .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"), "open-links")
    groups = connected_components(links.unionByName(_confirmed(open_links, docs, width, percent)))
    # Then the other pairs of open documents, until none is left that would join two groups.
    late = written(_confirmed(_undecided(members, groups, docs, width, percent), docs, width, percent), "late-links")
    if not late.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(late))
    labelled = written(classes.join(groups, F.col("id") == F.col("node"), "left")
                        .select("set1", "set2", F.coalesce("component", "id").alias("component_id")), "labelled")
    return (signed.select("id", "n_shingles", "set1", "set2").join(labelled, ["set1", "set2"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """The smallest document of each component, all columns unchanged."""
    groups = near_duplicates(docs, id_col, text_col, width, percent)
    return rows_without(docs, id_col, materialize(groups.filter(~F.col("kept")).select("doc_id"), "dropped"))
