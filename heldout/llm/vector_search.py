"""Exact top-k search by inner product, with a KD-tree for every shard of vectors.

Vectors are gathered into shards; each is a tree of median splits of the widest
component, with a tight bounding box for every node.  Queries go in blocks
against every shard.  Each query opens the node whose box allows the best
score, scores the vectors of a leaf, and stops when no open box can beat its
k-th score so far, which is carried from shard to shard within a task.  Every
vector is either scored or proved to be too far, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 1024
LEAF_ROWS = 128
#: Query blocks whose best results a task keeps at a time.
OPEN_BLOCKS = 16
_NONE = -(1 << 63)
_NO_ID = (1 << 63) - 1
_PACKED = "width int, ids binary, vectors binary, nodes binary"


def scaled_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``; null if the vector is empty or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.size(vector).cast("boolean") & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, scaled)


def median_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in tree order, and the nodes: first row, end, and the two children (0 for leaves), parents first."""
    order, nodes = np.arange(len(vectors)), [[0, len(vectors), 0, 0]]
    for node in nodes:  # grows as nodes are split
        first, end = node[:2]
        if end - first > LEAF_ROWS:
            rows, half = order[first:end], (end - first) // 2
            held = vectors[rows]
            at = int(np.argmax(held.max(axis=0) - held.min(axis=0)))
            order[first:end] = rows[np.argpartition(held[:, at], half)]
            node[2:] = len(nodes), len(nodes) + 1
            nodes += [[first, first + half, 0, 0], [first + half, end, 0, 0]]
    return order, np.array(nodes)


def _pack(rows_each: int, tree: bool):
    """Gather rows ``(id, vector)`` into packed rows of vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(width: int, least: int) -> Iterator[pa.RecordBatch]:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting[width], strict=True))
            while len(ids) >= least:
                some, held = ids[:rows_each], vectors[:rows_each]
                order, nodes = median_tree(held) if tree else (np.arange(len(some)), np.zeros((0, 4), np.int64))
                yield pa.RecordBatch.from_pylist([{
                    "width": width, "ids": some[order].tobytes(), "vectors": held[order].tobytes(),
                    "nodes": nodes.astype(np.int64).tobytes()}], pa.schema([
                        ("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("nodes", pa.binary())]))
                ids, vectors = ids[rows_each:], vectors[rows_each:]
            waiting[width] = [(ids, vectors)]

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            widths = lists.value_lengths().to_numpy()
            values, ends = np.floor(lists.flatten().to_numpy()), np.cumsum(widths)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                vectors = values[(ends[rows] - width)[:, None] + np.arange(width)]
                waiting.setdefault(width, []).append((ids[rows], vectors))
                if sum(len(i) for i, _ in waiting[width]) >= rows_each:
                    yield from packed(width, rows_each)
        for width in list(waiting):
            yield from packed(width, 1)

    return pack


def _exact_kind(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which all scores are exact: doubles up to 2**53, longs, Python's integers beyond."""
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    return np.float64 if largest < 1 << 53 else np.int64 if largest < 1 << 62 else object


def _whole(values: np.ndarray, kind: type) -> np.ndarray:
    """Whole doubles in an exact number type."""
    return np.array([[int(x) for x in row] for row in values.tolist()], object) if kind is object else values.astype(kind)


def search_shard(queries: np.ndarray, own: np.ndarray, best: tuple[np.ndarray, np.ndarray],
                 ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> None:
    """Improve ``best``, each query's scores and ids from best to worst, by one shard's vectors."""
    kind = _exact_kind(queries, vectors)
    q, v = _whole(queries, kind), _whole(vectors, kind)
    scores, names = best
    k = scores.shape[1]
    low, high = (np.array([edge(v[first:end], axis=0) for first, end in nodes[:, :2]], kind) for edge in (np.min, np.max))
    bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    shut = -np.inf if kind is np.float64 else -(1 << 62) * 2 if kind is np.int64 else -(10 ** 700)
    open_ = np.full(bound.shape, shut, kind)
    open_[:, 0] = bound[:, 0]
    active = np.arange(len(q))
    while len(active):
        node = open_[active].argmax(axis=1)
        near = (open_[active, node] >= scores[active, -1]) & (open_[active, node] > shut)
        active, node = active[near], node[near]
        open_[active, node] = shut
        for one in np.unique(node):
            rows, (first, end, left, right) = active[node == one], nodes[one]
            if left:
                open_[rows, left], open_[rows, right] = bound[rows, left], bound[rows, right]
                continue
            found = q[rows] @ v[first:end].T
            if kind is object:  # scores beyond a long count as its ends
                found = np.clip(found, _NONE + 1, _NO_ID)
            found = found.astype(np.int64)
            here = np.broadcast_to(ids[first:end], found.shape)
            found = np.where(here == own[rows, None], _NONE, found)
            all_scores = np.concatenate((scores[rows], found), axis=1)
            all_names = np.concatenate((names[rows], np.where(found == _NONE, _NO_ID, here)), axis=1)
            first_ones = np.lexsort((all_names, ~all_scores), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(all_scores, first_ones, axis=1)
            names[rows] = np.take_along_axis(all_names, first_ones, axis=1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` picks.

    Components are taken times ``scale`` and rounded down, so scores are whole
    numbers.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id, and a query's own id is left out.  Scores are
    exact; those beyond a long count as its ends.  Rows without an id and
    vectors that are null, empty or hold null or non-finite components take no
    part, and vectors are only compared with those of the same length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), scaled_components(F.col(vector_col), scale).alias("vector"),
                          is_query.alias("asks")).filter("id IS NOT NULL AND vector IS NOT NULL")
    shards = materialize(rows.select("id", "vector").mapInArrow(_pack(SHARD_ROWS, True), _PACKED), "vector-shards")
    asked = materialize(rows.filter("asks").select("id", "vector").mapInArrow(_pack(QUERY_ROWS, False), _PACKED), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

        def close() -> Iterator[pa.RecordBatch]:
            for own, (scores, names) in open_.items():
                query, held = np.repeat(np.frombuffer(own, np.int64), k), names.ravel() != _NO_ID
                yield pa.RecordBatch.from_arrays([pa.array(x[held]) for x in (query, names.ravel(), scores.ravel())],
                                                 names=["query_id", "vec_id", "score"])
            open_.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                own, queries, ids, held, nodes = (batch.column(i)[row].as_py() for i in range(1, 6))
                width = batch.column(0)[row].as_py()
                if own not in open_:
                    if len(open_) == OPEN_BLOCKS:
                        yield from close()
                    shape = (len(own) // 8, k)
                    open_[own] = np.full(shape, _NONE), np.full(shape, _NO_ID)
                search_shard(np.frombuffer(queries, np.float64).reshape(-1, width), np.frombuffer(own, np.int64), open_[own],
                             np.frombuffer(ids, np.int64), np.frombuffer(held, np.float64).reshape(-1, width),
                             np.frombuffer(nodes, np.int64).reshape(-1, 4))
        yield from close()

    # Every block of queries meets every shard: shards are dealt to parts, and each part gets all blocks.
    # These copies are many times the blocks' files, by whose size Spark would broadcast them, so they are merged.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = asked.select("width", F.col("ids").alias("own"), F.col("vectors").alias("queries"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = shards.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    pairs = blocks.join(dealt.hint("merge"), ["width", "part"]).select("width", "own", "queries", "ids", "vectors", "nodes")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
