"""Token ids of documents in binary shards with constant-time access by document key.

A store is a folder with one pair of files per shard and a Parquet table,
``shards``, that lists them.  ``*.ids`` holds nothing but the token ids of the
shard's documents in ascending key order, as little-endian unsigned integers
of 2 bytes (4 for vocabularies over 65,536).  ``*.index.npz`` holds the keys,
where each document begins, and a minimal perfect hash of the keys with a
stored fingerprint for each, so that a key is found, or known to be absent,
without a search.

Every attempt of a task writes under a name of its own, and only files of
finished attempts get into ``shards``, so lost executors leave no half files in
the store.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.shingles import blocks, mix

#: Chunks of text whose ids are kept for later texts in a task, characters encoded at once, and documents read at once.
KEPT_CHUNKS = 1_000_000
BLOCK_CHARS = 1 << 22
CHUNKS_IN_TEXT = 4096  # the library takes longer for each chunk of shorter and of much longer texts
BLOCK_DOCUMENTS = 1024
#: Hash places for each key and level; more make the hash faster to build and larger.
PLACES_PER_KEY = 2
_SHARDS = "shard long, file string, width int, first_key long, documents long, tokens long"


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of n distinct keys to its own number below n.

    Level by level, the keys that are alone in their place of a bit map stay
    there and the others go on to the next level; a key's number is the count
    of set bits before its own.
    """

    bits: np.ndarray  # all levels' bit maps, one byte for a bit
    before: np.ndarray  # set bits before each place
    levels: np.ndarray  # where each level begins, with the end

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        maps, left = [], keys
        while len(left):
            size = PLACES_PER_KEY * len(left)
            place = PerfectHash._place(left, len(maps), size)
            alone = np.bincount(place, minlength=size) == 1
            maps.append(alone)
            left = left[~alone[place]]
        bits = np.concatenate(maps) if maps else np.zeros(0, bool)
        return PerfectHash(np.packbits(bits), np.cumsum(bits, dtype=np.int64) - bits,
                           np.cumsum([0, *map(len, maps)]))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; other values get any number, or -1."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:], strict=False)):
            place = start + self._place(keys[open_], level, end - start)
            found = (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            out[open_[found]] = self.before[place[found]]
            open_ = open_[~found]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


class ByteTokenizer:
    """Encodes texts with a byte-level BPE file of the tokenizers library, each distinct chunk once.

    Such tokenizers never join across a single space between two other
    characters, so texts are cut there.  Arrow numbers the distinct chunks of a
    block of texts; only new ones are encoded, and the ids of all are gathered
    in numpy.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")
    _TWO_BLANKS = re.compile(r"\s\s")

    def __init__(self, definition: str):
        self.definition = definition
        self._forget()

    def _forget(self) -> None:
        """Start anew: numbers of known chunks, the ids of all in a row, and where each one's ids begin, with the end."""
        self.known, self.ids, self.bounds = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __getstate__(self) -> str:
        return self.definition

    def __setstate__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.__init__(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        names = self.library.get_vocab(with_added_tokens=True)
        self.size = max(names.values()) + 1
        self.bytes_of = np.zeros(self.size, np.int64)  # each sign of a name stands for one byte
        for name, i in names.items():
            self.bytes_of[i] = len(name)

    def _chunks(self, texts: Sequence[str]) -> pa.ListArray:
        """Every text cut at its single spaces."""
        odd = np.array([text != text.strip() or self._TWO_BLANKS.search(text) is not None for text in texts])
        plain = pc.split_pattern(pa.array([t for t, o in zip(texts, odd, strict=True) if not o], pa.string()), " ")
        other = pa.array([self._CUT.split(t) for t, o in zip(texts, odd, strict=True) if o], plain.type)
        place = np.empty(len(texts), np.int64)
        place[np.argsort(odd, kind="stable")] = np.arange(len(texts))
        return pa.concat_arrays([plain, other]).take(pa.array(place))

    def _learn(self, chunks: Sequence[str]) -> None:
        """Encode new chunks, each with the space before it, in a few texts, and cut the ids by their bytes."""
        texts = [" " + " ".join(chunks[i:i + CHUNKS_IN_TEXT]) for i in range(0, len(chunks), CHUNKS_IN_TEXT)]
        ids = np.concatenate([np.array(coded.ids, np.uint32) for coded in self.library.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.cumsum(pc.binary_length(pa.array(chunks, pa.string())).to_numpy().astype(np.int64) + 1)
        at = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)), strict=True))
        self.bounds = np.concatenate([self.bounds, len(self.ids) + at])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str], end: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text's ids begin, with the end of all."""
        cut = self._chunks(texts)
        bounds = cut.offsets.to_numpy()
        numbered = cut.flatten().dictionary_encode()
        distinct, chunk = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        first = bounds[:-1]  # a text's first chunk has no space before it
        later = np.zeros(len(distinct), bool)
        later[np.delete(chunk, first)] = True
        number = np.array(list(map(self.known.get, distinct, repeat(-1))), np.int64)
        new = np.flatnonzero(later & (number < 0))
        if len(self.known) + len(new) > KEPT_CHUNKS:
            self._forget()
            new = np.flatnonzero(later)
        if len(new):
            number[new] = len(self.known) + np.arange(len(new))
            self._learn([distinct[i] for i in new.tolist()])
        heads = [h.ids for h in self.library.encode_batch_fast([distinct[c] for c in chunk[first].tolist()], add_special_tokens=False)]
        # All pieces: distinct chunks (those that only begin texts have none), the texts' first chunks, the end.
        number[~later] = 0
        own = np.cumsum([len(self.ids), *map(len, heads), len(end)])
        starts = np.concatenate([self.bounds[number], own[:-1]])
        sizes = np.concatenate([self.bounds[np.minimum(number + 1, len(self.known))], own[1:]]) - starts
        pool = np.concatenate([self.ids, *(np.array(h, np.uint32) for h in [*heads, end])])
        chunk = chunk.astype(np.int64)
        chunk[first] = len(distinct) + np.arange(len(texts))
        chunk = np.insert(chunk, bounds[1:], len(starts) - 1)
        size = sizes[chunk]
        ends = np.cumsum(size)
        ids = pool[np.repeat(starts[chunk] - ends + size, size) + np.arange(size.sum())]
        return ids, np.concatenate(([0], ends))[bounds + np.arange(len(bounds))]


def load_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file on the machine that plans the job; tasks get it with the job."""
    with open(path, encoding="utf-8") as file:
        return ByteTokenizer(file.read())


def _storage_uri(spark: SparkSession, path: str) -> str:
    """The folder's full name on the file system that Spark itself takes for ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named in full, and the folder's path there."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def _index(keys: np.ndarray, bounds: np.ndarray, without: int) -> bytes:
    """The index file of a shard whose first ``without`` documents have no key; of equal keys the first row is found."""
    distinct, rows = np.unique(keys[without:], return_index=True)
    hashed = PerfectHash.build(distinct)
    row_of, marks = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
    number = hashed.numbers(distinct)
    row_of[number], marks[number] = rows + without, fingerprints(distinct)
    out = io.BytesIO()
    np.savez(out, keys=keys, bounds=bounds, rows=row_of, fingerprints=marks, without=without,
             bits=hashed.bits, before=hashed.before, levels=hashed.levels)
    return out.getvalue()


def write_token_store(docs: DataFrame, path: str, tokenizer: ByteTokenizer, end_id: int | None = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``, in ascending key order.

    Null texts count as empty; documents without a key come first and cannot be
    found by key.  Documents are dealt to shards by key ranges; ``path`` is a
    new folder on storage that all executors share.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    uri = _storage_uri(docs.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        storage, folder = _open_folder(uri)
        storage.create_dir(folder, recursive=True)
        name, coder = uuid.uuid4().hex, shared.value
        width = 2 if coder.size <= 1 << 16 else 4
        keys, sizes, without = [], [np.zeros(1, np.int64)], 0
        with storage.open_output_stream(f"{folder}/{name}.ids") as out:
            while batch is not None:
                keys.append(batch.column(0).fill_null(0).to_numpy())
                without += batch.column(0).null_count
                lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
                for first, last in blocks(lengths, BLOCK_CHARS):
                    texts = batch.column(1).slice(first, last - first).to_pylist()
                    ids, bounds = coder.encode([t or "" for t in texts], [] if end_id is None else [end_id])
                    sizes.append(np.diff(bounds))
                    out.write(ids.astype(f"<u{width}").tobytes())
                batch = next(batches, None)
        keys, bounds = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
        with storage.open_output_stream(f"{folder}/{name}.index.npz") as out:
            out.write(_index(keys, bounds, without))
        yield pa.RecordBatch.from_pylist([{
            "shard": int(keys[0]), "file": name, "width": width, "first_key": int(keys[0]),
            "documents": len(keys), "tokens": int(bounds[-1])}], pa.schema([
                ("shard", pa.int64()), ("file", pa.string()), ("width", pa.int32()), ("first_key", pa.int64()),
                ("documents", pa.int64()), ("tokens", pa.int64())]))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
     .repartitionByRange(partitions, "key").sortWithinPartitions("key")
     .mapInArrow(write, _SHARDS).write.parquet(f"{path}/shards"))


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as 4-byte little-endian integers) and, if asked for, ``token_ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(uri, row["file"], row["width"])
                for first in range(0, len(shard.keys), BLOCK_DOCUMENTS):
                    places = np.arange(first, min(first + BLOCK_DOCUMENTS, len(shard.keys)))
                    rows = shard.rows_of(places)
                    starts, ends = shard.bounds[rows], shard.bounds[rows + 1]
                    ids = shard.ids(starts[0], ends[-1])  # keys are stored in order, so their ids are one piece
                    at = np.stack((starts, ends), 1) - starts[0]
                    columns = [pa.array(shard.keys[places], mask=places < shard.without), pa.array(row["start"] + starts), pa.array(ends - starts),
                               pa.array([zlib.crc32(ids[a:b]) for a, b in at.tolist()], pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array([0, *at[:, 1]], pa.int32()), pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    uri = _storage_uri(spark, path)
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["token_ids"] * with_ids
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .repartition(partitions, "shard").select("file", "width", "start")
            .mapInArrow(read, ", ".join(f"{n} {'array<int>' if n == 'token_ids' else 'long'}" for n in names)))


class Shard:
    """One shard's files, opened for access by key; ``uri`` names the store in full."""

    def __init__(self, uri: str, name: str, width: int):
        self.storage, folder = _open_folder(uri)
        self.file, self.width = self.storage.open_input_file(f"{folder}/{name}.ids"), width
        with self.storage.open_input_file(f"{folder}/{name}.index.npz") as file:
            index = np.load(io.BytesIO(file.read()))
        self.keys, self.bounds, self.rows, self.marks = (index[k] for k in ("keys", "bounds", "rows", "fingerprints"))
        self.hashed, self.without = PerfectHash(index["bits"], index["before"], index["levels"]), int(index["without"])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from one place of the payload to another."""
        data = self.file.read_at(int(last - first) * self.width, int(first) * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first row of each key in constant time, or -1 for keys that are not here."""
        if not len(self.rows):
            return np.full(len(keys), -1)
        number = self.hashed.numbers(keys)
        row = self.rows[number]
        return np.where((number >= 0) & (self.marks[number] == fingerprints(keys)) & (self.keys[row] == keys), row, -1)

    def rows_of(self, places: np.ndarray) -> np.ndarray:
        """The rows of the keys at some places, found through the hash; documents without a key are where they are."""
        keyed = places[places >= self.without]
        keys = self.keys[keyed]
        found = self.find(keys)
        if (found < 0).any():
            raise ValueError(f"the index of a shard does not find its own key {keys[found < 0][0]}")
        repeats = keyed - self.without - np.searchsorted(self.keys[self.without:], keys)  # of a repeated key, the first is found
        return np.concatenate((places[places < self.without], found + repeats))

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document in constant time, or None if its key is not here."""
        row = self.find(np.array([key]))[0]
        return None if row < 0 else self.ids(self.bounds[row], self.bounds[row + 1])
