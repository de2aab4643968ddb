"""Hashed word shingles of whole texts, computed in numpy for a block of texts at once.

Words are the runs of bytes between ASCII white space (space and 0x09-0x0D) of
the UTF-8 text with A-Z lower-cased.  A text's shingle set holds the distinct
runs of ``width`` words; a text with fewer words has its whole word sequence as
its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd 64-bit multipliers of the hash functions (any odd constants do).
_POWER_BASE = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD6E8FEB86659FD93)

# Texts are hashed in blocks of about this many bytes: the working arrays take
# some fifty times as much memory.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_POWER_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(raw: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and end position of every run of bytes of ``raw`` that are ``inside`` a word.

    A word's hash is a polynomial over its bytes, taken from prefix sums: the
    sum up to its end less the sum up to its start, divided by the power at its
    start (odd numbers have inverses modulo 2**64).
    """
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _powers(_POWER_BASE, len(raw)), out=sums[1:])
    inverse = _powers(pow(_POWER_BASE, -1, 1 << 64), len(raw) + 1)
    value = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(value + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of every word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    return span_hashes(raw, (raw != 32) & ((raw < 9) | (raw > 13)))[:2]


def blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``limit`` bytes, or a single longer text."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first, hashes, bounds)`` for consecutive blocks of texts.

    Text ``first + i`` has the sorted distinct shingle hashes
    ``hashes[bounds[i]:bounds[i + 1]]``; null counts as empty.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    for first, last in blocks(np.array([len(e) + 1 for e in encoded])):
        block = encoded[first:last]
        words, starts = word_hashes(b" ".join(block))
        begins = np.concatenate(([0], np.cumsum([len(e) + 1 for e in block])))
        word_bounds = np.searchsorted(starts, begins)
        rows = np.repeat(np.arange(len(block)), np.diff(word_bounds))
        counts = np.diff(word_bounds)
        # A shingle starts at each word that has width - 1 more words of its
        # text behind it; a shorter text has one, over all its words.
        place = np.arange(len(words)) - word_bounds[rows]
        full = place + width <= counts[rows]
        short = (place == 0) & (counts[rows] < width)
        padded = np.concatenate((words, np.zeros(width, np.uint64)))
        value = np.zeros(len(words), np.uint64)
        for k in range(width):
            inside = place + k < counts[rows]
            value = np.where(inside, mix(value * _STEP + padded[k:k + len(words)]), value)
        keep = full | short
        rows, value = rows[keep], value[keep]
        order = np.lexsort((value, rows))
        rows, value = rows[order], value[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])
        rows, value = rows[new], value[new]
        yield first, value, np.searchsorted(rows, np.arange(len(block) + 1))
