"""Benchmark decontamination: which documents hold passages of benchmark items, and where.

A passage is a window of ten consecutive words of an item, or the whole item if
it has fewer.  Finding them is a set join with full containment, so a window
can only occur where every one of its shingles does, and one necessary shingle
is enough to look for.  Shingles are ordered by how often they occur in all
documents; each window is looked for by its rarest.  Where that shingle occurs,
its position in the window gives the only place where the window can lie; if
it fits into the document there, all of its words are compared, byte by byte.

The windows go to the tasks in blocks of a bounded size; a benchmark of any
usual size is one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.llm.shingles import blocks, mix, span_hashes
from heldout.operators.sizing import materialize, small_enough_to_broadcast

WINDOW = 10
#: Words of a shingle; shorter items are looked for as a whole.
SHINGLE = 5
#: Windows that a task holds at once, with some 600 bytes for each.
BLOCK_WINDOWS = 250_000
#: Bits of the map that most positions fail before any search.
SIEVE_BITS = 22
#: Places in documents that are compared with windows at once.
PLACES = 1 << 14
_STEP = np.uint64(0xD6E8FEB86659FD93)  # any odd constant does
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SIEVE = np.uint64((1 << SIEVE_BITS) - 1)
_SPANS = "array<struct<first:long, last:long>>"
_FOUND = f"n_words long, spans {_SPANS}, sets array<long>"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all other than ASCII characters, A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), lambda w: w != "")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, window)``: the distinct windows of each item as words joined by spaces; ids become strings."""
    cut = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"), words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return (cut.filter(F.size("words") > 0).withColumn("first", F.explode(starts))
            .select("item_id", F.array_join(F.slice("words", F.col("first"), WINDOW), " ").alias("window")).distinct())


class Words:
    """The words of some texts, side by side."""

    def __init__(self, texts: Sequence[str | None]):
        data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        self.raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
        self.hashes, self.starts, self.ends = span_hashes(self.raw, _WORD_BYTE[self.raw])
        # Text i has the words bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, np.cumsum([0, *(len(d) + 1 for d in data)]))
        self.text = np.repeat(np.arange(len(data)), np.diff(self.bounds))

    def shingles(self, widths: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Each width with the hashes of the runs of so many words that start at each word."""
        value = np.zeros(len(self.hashes), np.uint64)
        padded = np.concatenate((self.hashes, np.zeros(SHINGLE, np.uint64)))
        for width in range(1, max(widths, default=0) + 1):
            value = mix(value * _STEP + padded[width - 1:width - 1 + len(value)])
            if width in widths:
                yield width, value


def _same(a: Words, a_first: np.ndarray, b: Words, b_first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether ``counts`` words of ``a`` and of ``b``, from the given ones on, are the same bytes."""
    pair = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    x, y = a_first[pair] + step, b_first[pair] + step
    sizes = a.ends[x] - a.starts[x]
    differ = sizes != b.ends[y] - b.starts[y]
    sizes = np.where(differ, 0, sizes)
    byte = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wrong = a.raw[np.repeat(a.starts[x], sizes) + byte] != b.raw[np.repeat(b.starts[y], sizes) + byte]
    return np.bincount(pair[differ], minlength=len(counts)) + np.bincount(np.repeat(pair, sizes)[wrong], minlength=len(counts)) == 0


class Patterns:
    """Windows with the shingles by which they are looked for, sorted by shingle."""

    def __init__(self, windows: Sequence[str], sets: np.ndarray):
        """All shingles of all windows; ``sets`` numbers the set of items that hold each window."""
        self.words, self.sets = Words(windows), sets
        self.sizes = np.diff(self.words.bounds)
        width_of, window = np.minimum(self.sizes, SHINGLE), self.words.text
        self.widths = np.unique(width_of).tolist()
        left = self.words.bounds[window + 1] - np.arange(len(window))
        columns = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width, values in self.words.shingles(self.widths):
            place = np.flatnonzero((width_of[window] == width) & (left >= width))
            for column, part in zip(columns, (values[place], window[place], place - self.words.bounds[window[place]]), strict=True):
                column.append(part)
        self._keep(*map(np.concatenate, columns))

    def _keep(self, tokens: np.ndarray, window: np.ndarray, offset: np.ndarray) -> None:
        """Take these shingles, each with its window and the words of the window before it."""
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.window, self.offset = tokens[order], window[order], offset[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.tokens & _SIEVE] = True

    def keep_rarest(self, occurrences: np.ndarray) -> None:
        """Look for each window by its rarest shingle only, given how often each occurs."""
        order = np.lexsort((self.offset, occurrences, self.window))
        rarest = order[np.unique(self.window[order], return_index=True)[1]]
        self._keep(self.tokens[rarest], self.window[rarest], self.offset[rarest])

    def places(self, docs: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in documents whose shingle is a token, with the first and the end of its equals in ``tokens``."""
        for _, values in docs.shingles(self.widths):
            place = np.flatnonzero(self.sieve[values & _SIEVE])
            first = np.searchsorted(self.tokens, values[place])
            last = np.searchsorted(self.tokens, values[place], "right")
            yield place[last > first], first[last > first], last[last > first]

    def occurrences(self, docs: Words) -> np.ndarray:
        """How often each token occurs in some documents."""
        change = np.zeros(len(self.tokens) + 1, np.int64)
        for _, first, last in self.places(docs):
            change += np.bincount(first, minlength=len(change)) - np.bincount(last, minlength=len(change))
        return np.cumsum(change)[:-1]

    def found(self, docs: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words of occurring windows, and which windows they are."""
        for places, firsts, lasts in self.places(docs):
            for cut in range(0, len(places), PLACES):
                place, first, last = (a[cut:cut + PLACES] for a in (places, firsts, lasts))
                equals = last - first
                token = np.repeat(last - np.cumsum(equals), equals) + np.arange(equals.sum())
                place, window = np.repeat(place, equals), self.window[token]
                start, size, text = place - self.offset[token], self.sizes[window], docs.text[place]
                fits = (start >= docs.bounds[text]) & (start + size <= docs.bounds[text + 1])
                start, window = start[fits], window[fits]
                right = _same(docs, start, self.words, self.words.bounds[window], self.sizes[window])
                yield start[right], window[right]


def _in_blocks(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """The words of a batch of texts in blocks of bounded size (or one long text), with each block's range."""
    for first, last in blocks(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1):
        yield first, last, Words(texts.slice(first, last - first).to_pylist())


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list for each of ``n`` rows from values sorted by their row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _marked(docs: Words, patterns: Patterns, spans: pa.Array, sets: pa.Array) -> list[pa.Array]:
    """Word counts, spans and item sets of some documents, with those that were known before."""
    change = np.zeros(len(docs.text) + 1, np.int64)
    base = docs.bounds[pc.list_parent_indices(spans).to_numpy()]
    known = spans.flatten()
    np.add.at(change, base + known.field("first").to_numpy(), 1)
    np.add.at(change, base + known.field("last").to_numpy() + 1, -1)
    pairs = [np.stack([pc.list_parent_indices(sets).to_numpy(), sets.flatten().to_numpy()], 1)]
    for start, window in patterns.found(docs):
        np.add.at(change, start, 1)
        np.add.at(change, start + patterns.sizes[window], -1)
        pairs.append(np.stack([docs.text[start], patterns.sets[window]], 1))
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    text = docs.text[hit]
    new = np.ones(len(hit) + 1, bool)  # where a span begins
    new[1:-1] = (np.diff(hit) > 1) | (np.diff(text) > 0)
    first, last, text = hit[new[:-1]], hit[new[1:]], text[new[:-1]]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    ends = pa.StructArray.from_arrays([pa.array(place - docs.bounds[text], pa.int64()) for place in (first, last)], ["first", "last"])
    n = len(docs.bounds) - 1
    return [pa.array(np.diff(docs.bounds), pa.int64()), _lists(text, ends, n), _lists(pairs[:, 0], pa.array(pairs[:, 1], pa.int64()), n)]


def _with_rarest(patterns: Patterns, docs: DataFrame) -> Patterns:
    """Patterns that look for each window by the shingle that is rarest in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.tokens), np.int64)
        for batch in batches:
            for _, _, texts in _in_blocks(batch.column(0)):
                total += shared.value.occurrences(texts)
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], names=["token", "n"])

    # One row per shingle of the block of windows, at most.
    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    occurrences = np.zeros(len(patterns.tokens), np.int64)
    occurrences[counts["token"]] = counts["n"]
    patterns.keep_rarest(occurrences)
    return patterns


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Where documents hold windows of items, and the items they are from.

    The first result has a row per document: its id, ``n_words``, ``spans``
    (first and last word of each run of words that lie in windows, from 0) and
    ``sets``, which point to rows of the second: ``set`` and ``items``, the
    sorted ids of the items that hold the same windows.  So a passage that many
    items and many documents share is never spelled out for each pair.

    Null texts have no words, items without words no windows, null item ids
    count as an empty id, items with equal ids as one; repeated documents each
    keep their row, and further columns are ignored.
    """
    held = materialize(item_windows(items).groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items")), "windows")
    sets = materialize(held.select("items").distinct().withColumn("set", F.monotonically_increasing_id()), "item-sets")
    windows = materialize(held.join(sets, "items").select("window", "set"), "numbered-windows")
    parts = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("text"),
                        F.array().cast(_SPANS).alias("spans"), F.array().cast("array<long>").alias("sets"))
    for part in range(parts):
        block = windows.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toPandas()
        patterns = _with_rarest(Patterns(block["window"].tolist(), block["set"].to_numpy(np.int64)), found)
        found = _search(found, id_col, patterns, last=part == parts - 1)
    return found, sets


def _search(found: DataFrame, id_col: str, patterns: Patterns, last: bool) -> DataFrame:
    """Add what one block of windows finds; texts are handed on to the next block, if there is one."""
    shared = found.sparkSession.sparkContext.broadcast(patterns)
    names = [id_col, "n_words", "spans", "sets"] + ["text"] * (not last)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spans, sets = batch.columns
            for first, end, docs in _in_blocks(texts):
                ids_, texts_, spans_, sets_ = (c.slice(first, end - first) for c in (ids, texts, spans, sets))
                yield pa.RecordBatch.from_arrays([ids_, *_marked(docs, shared.value, spans_, sets_)] + [texts_] * (not last), names=names)

    kind = found.schema[id_col].dataType.simpleString()
    out = found.select(id_col, "text", "spans", "sets").mapInArrow(search, f"`{id_col}` {kind}, {_FOUND}" + ", text string" * (not last))
    return out if last else materialize(out, "searched-documents")


def item_lists(found: DataFrame, sets: DataFrame) -> DataFrame:
    """``(sets, items)``: the sorted ids of all items behind each distinct value of ``found.sets``."""
    return (found.select("sets").distinct().withColumn("set", F.explode_outer("sets")).join(sets, "set", "left")
            .withColumn("item", F.explode_outer("items")).groupBy("sets").agg(F.array_sort(F.collect_set("item")).alias("items")))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how many of its words lie in windows of items, and of which.

    ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    sorted item ids, joined by commas), ``contaminated`` and ``spans``; see
    ``find_passages``.
    """
    found, sets = find_passages(docs, items)
    found = materialize(found, "passages")
    lists = item_lists(found, sets).select("sets", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return (found.join(small_enough_to_broadcast(materialize(lists, "item-lists")), "sets").withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"), "spans"))
