"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node stands for one distinct sequence of first turns (role and text); the
root stands for the empty one.  Most prefixes of a large corpus belong to a
single conversation, so a count-min sketch of all prefix digests comes first:
where it estimates one, the prefix is surely alone, and its node is finished
where it is read.  Only prefixes that may be shared are shuffled and grouped.
The sketch never estimates too little, so any width gives the same nodes; a
wider one leaves fewer to group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize

#: Counter rows of the sketch; each takes its place from its own four bytes of a digest.
ROWS = 4
#: The widest sketch, in counters of one byte for each row: 256 MB in all.
WIDEST = 1 << 26
#: Counters that travel together when the tasks' sketches are added up.
BLOCK = 1 << 16
#: Ids of one node that are written out together.
IDS = 1 << 16
ROOT = bytes(16)
_PREFIXES = "conv_id long, depth long, node binary, parent binary, chars long, last boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and depth, from turns in order; a node's digest covers all turns up to it."""
    names = ["conv_id", "depth", "node", "parent", "chars", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    held, done = None, []  # the newest row waits until it is known whether a turn follows
    for batch in batches:
        for conv_id, turn, chars in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held is None or held[0] != conv_id:
                if held:
                    done.append((*held, True))
                held = (conv_id, 0, ROOT, None, 0)
            if turn is not None:
                done.append((*held, False))
                held = (conv_id, held[1] + 1, blake2b(held[2] + turn, digest_size=16).digest(), held[2], chars)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
            done = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*held, True), types, strict=True)], names=names)


def _places(digests: pa.Array, width: int) -> np.ndarray:
    """Each digest's place in every row of a sketch; nulls count as the root."""
    data = b"".join(d or ROOT for d in digests.to_pylist())
    return np.frombuffer(data, "<u4").reshape(-1, ROWS).T & np.uint32(width - 1)


def _add(counters: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Sums of counters that only tell none, one and several apart."""
    return np.minimum(counters + more, 2).astype(np.uint8)


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """The count-min sketch of all nodes: ``ROWS`` rows of ``width`` counters."""
    size = min(BLOCK, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row, places in zip(counters, _places(batch.column(0), width), strict=True):
                place, times = np.unique(places, return_counts=True)
                row[place] = _add(row[place], np.minimum(times, 2))
        for i, block in enumerate(counters.reshape(-1, size)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([block.tobytes()])], names=["block", "counters"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sum_ = None, None
        for batch in batches:
            for i, counters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                mine = np.frombuffer(counters, np.uint8)
                if held is not None and held != i:
                    yield pa.RecordBatch.from_arrays([pa.array([held], pa.int64()), pa.array([sum_.tobytes()])], names=["block", "counters"])
                sum_ = _add(sum_, mine) if held == i else mine
                held = i
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held], pa.int64()), pa.array([sum_.tobytes()])], names=["block", "counters"])

    schema = "block long, counters binary"
    blocks = (prefixes.select("node").mapInArrow(count, schema)
              .repartition("block").sortWithinPartitions("block").mapInArrow(total, schema))
    out = np.zeros((ROWS * width // size, size), np.uint8)
    for row in blocks.toLocalIterator():  # as many bytes as the sketch has counters
        out[row.block] = np.frombuffer(row.counters, np.uint8)
    return out.reshape(ROWS, width)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Prefixes with ``alone`` and ``parent_alone``: whether the sketch proves that no other conversation has them."""
    width = 1 << 10
    while width < min(4 * prefixes.count(), WIDEST):
        width *= 2
    shared = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, width))

    def alone(digests: pa.Array) -> pa.Array:
        places = _places(digests, width)
        return pa.array(np.min([row[p] for row, p in zip(shared.value, places, strict=True)], axis=0) == 1)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, alone(batch.column("node")), alone(batch.column("parent"))],
                names=[*batch.schema.names, "alone", "parent_alone"])

    return prefixes.mapInArrow(screen, f"{_PREFIXES}, alone boolean, parent_alone boolean")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's blocks of ids, joined by commas, from blocks in order."""
    held, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node == held:
                digest.update(b"," + ids.encode())
                continue
            if held is not None:
                nodes.append(held)
                hashes.append(digest.hexdigest())
            held, digest = node, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _endings(shared: DataFrame) -> DataFrame:
    """For each shared node at which conversations end, the SHA-256 of their ids in ascending order.

    Ids are first joined in blocks of neighbouring ids, so that the one task
    that must hash a common conversation's ids only reads finished text.
    """
    return (shared.filter("last").groupBy("node", F.floor(F.col("conv_id") / IDS).alias("block"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_joined_ids, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count in
    the order of ``turn``, null first, equal ones in a fixed order of their
    content.  ``conversations`` may list further ``conv_id`` values, for those
    without turns.  Null roles and texts count as empty; rows without a
    ``conv_id`` are left out, repeated rows are repeated turns, further columns
    are ignored, and no conversations give no nodes.

    ``conv_id`` is the smallest member, ``depth`` the number of turns,
    ``parent_conv_id`` the parent's ``conv_id``; ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, children and childless nodes below (or at) the
    node; ``saved_tokens`` adds up ``(n_convs - 1)`` times the code points of the
    last text over the node and all below it; ``ends_sha256`` covers the ids of
    the members that end here, ascending and joined by commas.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    prefixes = materialize(
        rows.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
        .select("conv_id", "digest", "chars").mapInArrow(_prefixes, _PREFIXES), "prefixes")
    screened = materialize(_screened(prefixes), "screened-prefixes")
    lone, shared = screened.filter("alone"), screened.filter("NOT alone")

    # Exact groups.  Members of a node have equal turns, so any one tells its depth, parent and length.
    groups = materialize(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("parent_alone").alias("parent_alone"), F.min("chars").alias("chars"), F.count("*").alias("n_convs")), "prefix-groups")
    edges = (groups.select("parent", "parent_alone").unionByName(lone.select("parent", "parent_alone"))
             .filter("parent IS NOT NULL AND NOT parent_alone"))
    children = edges.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = materialize(groups.join(children, "node", "left").fillna(0, "n_children"), "prefix-tree")

    # What lies below a node: each node and each leaf is told to its smallest member, whose own prefixes are
    # the node's ancestors.  So a sum along every conversation, then one over members, counts each node once.
    zero = F.lit(0).cast("long")
    told = (shared.select("conv_id", "depth", "node", zero.alias("leaves"), zero.alias("saved"))
            .unionByName(lone.filter("last").select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), (zero + 1).alias("leaves"), zero.alias("saved")))
            .unionByName(tree.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"),
                                     (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
                         .filter("leaves + saved > 0")))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))  # equal depths count together
    sums = (told.withColumns({"leaves": F.sum("leaves").over(below), "saved": F.sum("saved").over(below)})
            .filter("node IS NOT NULL").groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    empty = F.sha2(F.lit(""), 256)
    full = (tree.join(sums, "node").join(_endings(shared), "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", empty))
            .drop("node", "chars"))
    single = lone.select("conv_id", "depth", "parent", "parent_alone", F.lit(1).cast("long").alias("n_convs"),
                         (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
                         F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(empty).alias("ends_sha256"))
    nodes = full.unionByName(single)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # The parent of a lone prefix's child is its own conversation's; the root has none; the others are looked up.
    known = F.col("parent").isNull() | F.col("parent_alone")
    own = nodes.filter(known).withColumn("parent_conv_id", F.when(F.col("parent").isNotNull(), F.col("conv_id")))
    looked_up = nodes.filter(~known).join(tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return own.select(*names).unionByName(looked_up.select(*names))
