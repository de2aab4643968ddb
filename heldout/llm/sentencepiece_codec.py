"""Encode whole texts to SentencePiece ids and back, in numpy.

The ids equal those of the SentencePiece library for byte-pair (BPE) models
with byte fallback and identity normalisation.  A text is cut into words, the
distinct words of a block are grouped by length, and all words of one length
advance together, character by character: hashes of all substrings that end
there are looked up among the sorted piece keys, and the best piece that may
follow what stands before it is stored as a back pointer.

A word's encoding is the one path whose neighbouring pieces would all survive
merging.  Whether two pieces may stand side by side is decided by undoing their
merges from the latest to the first: if the parts that touch would have merged
earlier, they may not.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.shingles import mix

SPACE = "▁"
_BASE = 0x9E3779B97F4A7C15
#: Words whose ids are kept for later texts in a task, and texts encoded at once.
KEPT_WORDS = 500_000
BLOCK_CHARS = 1 << 20
#: Places (as a power of two) for answers on neighbouring pieces.
KEPT_PAIRS_LOG2 = 19
#: Places (as a power of two) of the maps that most substrings fail before any search.
SIEVE_LOG2 = 18
_NEVER = np.int64(1) << 40


def _spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[s:s + n]`` for each start and length."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece BPE model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(self.size) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        texts = {p: i for i, p in enumerate(pieces) if i not in special}
        self.blanks = {len(p): i for p, i in texts.items() if not p.strip(SPACE)}
        words = {p: i for p, i in texts.items() if len(p) == 1 or p.strip(SPACE)}
        if any(SPACE in p[1:] for p in words):
            raise ValueError("pieces that hold a space after another character are not supported")
        apart = "".join(c for c in "\n\r\t" if not any(c in p for p in words))
        self.words = re.compile(f"[{apart}]|{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" if apart
                                else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.longest = max(map(len, words))
        # The order in which merges happen; single characters are there from the start.
        order = sorted((-library.get_score(i), i) for p, i in words.items() if len(p) > 1)
        self.rank = np.full(self.size + 1, -1, np.int64)
        self.rank[[i for _, i in order]] = np.arange(len(order))
        self._index_pieces(words)
        self._index_merges(words)
        data = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids):
            data[i] = bytes([b])
        self.piece_bytes = np.frombuffer(b"".join(data), np.uint8)
        self.piece_sizes = np.array([len(d) for d in data])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.known: dict[str, bytes] = {}
        self.answers = np.full(1 << KEPT_PAIRS_LOG2, -1, np.int64)

    def _index_pieces(self, words: dict[str, int]) -> None:
        by_length = defaultdict(list)
        for p in words:
            by_length[len(p)].append(p)
        self.keys, self.ids, self.sieves = {}, {}, {}
        for n, group in by_length.items():
            keys = self._prefix_hashes(group, n)[n]
            at = np.argsort(keys)
            self.sieves[n] = np.zeros(1 << SIEVE_LOG2, bool)
            self.sieves[n][keys >> np.uint64(64 - SIEVE_LOG2)] = True
            self.keys[n], self.ids[n] = keys[at], np.array([words[p] for p in group])[at]

    def _index_merges(self, words: dict[str, int]) -> None:
        """Every pair of pieces that joins to a piece, and the last merge that forms each piece."""
        rank, pairs = self.rank, []
        self.left, self.right = np.full(self.size + 1, -1), np.full(self.size + 1, -1)
        for p, i in words.items():
            pairs += [(words[p[:k]] * (self.size + 1) + words[p[k:]], rank[i])
                      for k in range(1, len(p)) if p[:k] in words and p[k:] in words]
            parts = list(p)
            while len(parts) > 1:
                joined = [(rank[words[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                          if a + b in words]
                if not joined:
                    break
                k = min(joined)[1]
                if len(parts) == 2:
                    self.left[i], self.right[i] = words[parts[0]], words[parts[1]]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
        pairs.sort()
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs, strict=True))

    @staticmethod
    def _prefix_hashes(words: Sequence[str], length: int) -> np.ndarray:
        """Hashes of the first 0, 1, ... ``length`` characters of words of that length, a column for each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).T
        out = np.zeros((length + 1, len(words)), np.uint64)
        for i in range(length):
            out[i + 1] = (out[i] + codes[i] + np.uint64(1)) * np.uint64(_BASE)
        return out

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair may stand side by side, with the pairs asked for lately at hand."""
        pair = left * (self.size + 1) + right
        place = mix(pair.astype(np.uint64)) >> np.uint64(64 - KEPT_PAIRS_LOG2)
        kept = self.answers[place]
        new = np.flatnonzero(kept >> 1 != pair)
        if len(new):
            kept[new] = pair[new] * 2 + self._undisturbed(left[new], right[new])
            self.answers[place[new]] = kept[new]
        return (kept & 1).astype(bool)

    def _undisturbed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces as it is."""
        good, open_ = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), _NEVER)
        while len(open_):
            key = left * (self.size + 1) + right
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit)
            good[open_[joined]] = False
            a, b = self.rank[left], self.rank[right]
            undo_left = a > b
            go = ~joined & (np.maximum(a, b) >= 0)
            limit = np.where(undo_left, a, b + 1)[go]
            left, right, open_ = (np.where(undo_left, self.right[left], left)[go],
                                  np.where(undo_left, right, self.left[right])[go], open_[go])
        return good

    def _pieces_within(self, words: Sequence[str], length: int) -> tuple[np.ndarray, ...]:
        """Where pieces end in words of one length, the word, the piece and its length, by end and then by length.

        A character without a piece has the id ``size``.
        """
        hashes, found = self._prefix_hashes(words, length), []
        for n in range(1, min(length, self.longest) + 1):
            if n not in self.keys:
                continue
            key = (hashes[n:] - hashes[:-n] * np.uint64(pow(_BASE, n, 1 << 64))).ravel()
            place = np.arange(len(key)) if n == 1 else np.flatnonzero(self.sieves[n][key >> np.uint64(64 - SIEVE_LOG2)])
            key = key[place]
            at = np.minimum(np.searchsorted(self.keys[n], key), len(self.keys[n]) - 1)
            hit = self.keys[n][at] == key
            piece = np.where(hit, self.ids[n][at], self.size)
            if n > 1:
                place, piece = place[hit], piece[hit]
            found.append((place // len(words) + n, place % len(words), piece, np.full(len(place), n)))
        end, *others = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        return end[order], *(x[order] for x in others)

    def _encode_equal(self, words: Sequence[str], length: int) -> list[bytes]:
        """Piece ids of words of one length, as the bytes of 32-bit integers."""
        ends, rows, pieces, sizes = self._pieces_within(words, length)
        last = np.full((length + 1, len(words)), -1)
        step = np.zeros((length + 1, len(words)), np.int64)
        bounds = np.searchsorted(ends, np.arange(1, length + 2)).tolist()
        for end, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
            row, piece, size = rows[a:b], pieces[a:b], sizes[a:b]
            fits = size == end
            inner = np.flatnonzero(~fits)
            fits[inner] = self._may_follow(last[end - size[inner], row[inner]], piece[inner])
            row = row[fits]
            last[end, row], step[end, row] = piece[fits], size[fits]  # of several, the longest comes last and stays
        return self._paths(words, last, step)

    def _paths(self, words: Sequence[str], last: np.ndarray, step: np.ndarray) -> list[bytes]:
        """Follow all words' back pointers together; a character without a piece becomes its bytes."""
        row, end, taken = np.arange(len(words)), np.full(len(words), len(last) - 1), []
        while len(row):
            taken.append((row, end, last[end, row]))
            end = end - step[end, row]
            row, end = row[end > 0], end[end > 0]
        row, end, ids = map(np.concatenate, zip(*reversed(taken), strict=True))
        order = np.argsort(row, kind="stable")
        row, end, ids = row[order], end[order], ids[order]
        unknown = np.flatnonzero(ids == self.size)
        if len(unknown):
            spelled = [self.byte_ids[list(words[r][e - 1].encode("utf-8", "surrogatepass"))]
                       for r, e in zip(row[unknown].tolist(), end[unknown].tolist(), strict=True)]
            at = np.repeat(unknown, [len(s) for s in spelled])
            row, ids = np.insert(row, at, row[at]), np.insert(ids, at, np.concatenate(spelled))
            row, ids = row[ids < self.size], ids[ids < self.size]
        data, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(np.bincount(row, minlength=len(words)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _blank_run(self, n: int) -> list[int]:
        """Pieces of ``n`` spaces in a row, the longest first."""
        most = max(self.blanks)
        return [self.blanks[min(most, n - done)] for done in range(0, n, most)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words; all spaces of a word but the last stand apart from its other characters."""
        extra = {word: len(word) - len(word.lstrip(SPACE)) - 1 for word in words if word.startswith(SPACE * 2)}
        cores = words.difference(extra).union(word[n:] for word, n in extra.items()) if extra else words
        for length, group in groupby(sorted(cores, key=len), len):
            equal = list(group)
            self.known.update(zip(equal, self._encode_equal(equal, length), strict=True))
        for word, n in extra.items():
            path = array("i", self.known[word[n:]])
            alone = path[0] == self.blanks[1]
            self.known[word] = array("i", self._blank_run(n + alone)).tobytes() + path[alone:].tobytes()

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids begin (with the end as last value)."""
        cut = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*cut)
        new = words.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        parts = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        return (np.frombuffer(b"".join(parts), np.int32),
                np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts], dtype=np.int64))))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of encoded ids; bytes that are not UTF-8 become U+FFFD."""
        data = _spread(self.piece_bytes, self.piece_starts[ids], self.piece_sizes[ids]).tobytes()
        ends = np.concatenate(([0], np.cumsum(self.piece_sizes[ids])))[bounds].tolist()
        return [data[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def load_codec(path: str) -> PieceCodec:
    """The codec of a model file on the machine that plans the job; tasks get it with the job."""
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_documents(docs: DataFrame, codec: PieceCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece_ids, restored)`` for every row of ``docs``.

    ``restored`` says whether decoding the ids gives the text back, which only
    texts with U+2581 (the model's sign for a space) or lone surrogates fail.
    Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            first = 0
            while first < len(texts):
                last, chars = first, 0
                while last < len(texts) and (last == first or chars + len(texts[last] or "") <= BLOCK_CHARS):
                    chars += len(texts[last] or "")
                    last += 1
                pieces, bounds = shared.value.encode(texts[first:last])
                back = shared.value.decode(pieces, bounds)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces)),
                     pa.array([(a or "") == b for a, b in zip(texts[first:last], back, strict=True)], pa.bool_())],
                    names=["doc_id", "piece_ids", "restored"])
                first = last

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(encode, "doc_id long, piece_ids array<int>, restored boolean"))


def decode_documents(encoded: DataFrame, codec: PieceCodec, id_col: str = "doc_id",
                     ids_col: str = "piece_ids") -> DataFrame:
    """``(doc_id, text)`` for every row of encoded documents; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = shared.value.decode(lists.flatten().to_numpy(zero_copy_only=False),
                                        np.concatenate(([0], np.cumsum(sizes))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return (encoded.select(F.col(id_col).cast("long"), F.col(ids_col).cast("array<int>"))
            .mapInArrow(decode, "doc_id long, text string"))
