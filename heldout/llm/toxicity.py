"""Score texts for toxicity after undoing disguised spellings.

Writers hide words by look-alike signs (``1d10t``), spacing (``i d i o t``) and
repetition (``idiooot``).  Such spans are read as the output of a noisy channel:
every sign may stand for itself or for letters it looks like, separators and
repeats may have been put in, and the likeliest letters under a character
trigram model of the whole corpus are found by the Viterbi algorithm.

The restored text is scored by the letter runs it holds.  Runs that labelled
toxic texts hold much more often than others count as evidence, and a logistic
regression on a text's strongest evidence gives the score, so one word is
enough in a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.sampling import sample_of_each
from heldout.llm.shingles import word_hashes

#: Signs the character model tells apart; the first stands for all others, digits count as 0.
ALPHABET = "\0 abcdefghijklmnopqrstuvwxyz0'àáâäåæçèéêëìíîïñòóôöœùúûüß"
#: What a sign in a disguised word may stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "€": "e", "*": ""}
#: Log cost of reading a sign as a letter, and of taking a repeated letter or a separator as put in.
DISGUISE_COST = 1.0

_LETTER = r"[^\W\d_]"
_DISGUISED = re.compile(
    rf"(?:(?<!\w){_LETTER}[ .\-_*]){{3,}}{_LETTER}(?!\w)"         # single letters in a row
    rf"|{_LETTER}*(?:{_LETTER}[0-9@$!|+€*]+|[0-9@$|€]+)(?={_LETTER})[^\W_]?[\w@$!|+€*]*"  # signs among letters
    rf"|\w*({_LETTER})\1\1\w*")                                    # a letter three times or more

#: Spans up to this length are words that may come again; their readings are kept.
WORD_SPAN = 40
#: Signs after which the letters that all readings share are put down.
SETTLE_EVERY = 32

GRAM = 5  # bytes of a letter run, with the spaces around words
PLACES_LOG2 = 20
#: Labelled rows to learn from, for each label; longer texts are not sampled.
TRAINING_ROWS = 3000
TRAINING_CHARS = 20_000

_CODES = np.zeros(0x2000, np.uint32)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_CODES[[ord(c) for c in "0123456789"]] = ALPHABET.index("0")
_CODES[[9, 10, 13]] = 1
# 1 for letters, 2 for separators, 3 for signs that may stand for a letter.
_KINDS = np.array([3 if chr(i) in LOOK_ALIKES else 2 if chr(i) in " .-_" else int(chr(i).isalpha())
                   for i in range(0x2100)], np.uint8)


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.where(points < len(_CODES), points, 0)]


def _suspects(text: str) -> list[int]:
    """Where a sign stands before a letter, a letter stands three times, or three single letters follow one another."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _KINDS[np.where(points < len(_KINDS), points, 0)]
    letter, n = kind == 1, max(len(points) - 4, 0)
    single = letter[:n] & letter[2:n + 2] & letter[4:] & (kind[1:n + 1] == 2) & (kind[3:n + 3] == 2)
    single[1:] &= ~letter[:max(n - 1, 0)]
    found = np.zeros(len(points), bool)
    found[:-1] = (kind[:-1] >= 3) & letter[1:]
    found[:-2] |= letter[:-2] & (points[:-2] == points[1:-1]) & (points[:-2] == points[2:])
    found[:n] |= single
    return np.flatnonzero(found).tolist()


def count_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three signs follow one another in all texts, summed up in the tasks first."""
    size = len(ALPHABET)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    code = np.concatenate(([1, 1], _codes(text), [1]))
                    total += np.bincount((code[:-2] * size + code[1:-1]) * size + code[2:], minlength=size ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    out = np.zeros(size ** 3)
    for row in (docs.select(text_col).mapInArrow(count, "trigram long, n long")
                .groupBy("trigram").agg(F.sum("n").alias("n")).collect()):
        out[row.trigram] = row.n
    return out.reshape(size, size, size)


class Restorer:
    """Reads disguised spans as the letters they most likely stand for."""

    def __init__(self, trigrams: np.ndarray):
        pairs = trigrams.sum(axis=0) + 0.1
        pairs /= pairs.sum(axis=1, keepdims=True)
        self.cost = -np.log((trigrams + 5 * pairs) / (trigrams.sum(axis=2, keepdims=True) + 5))

    @lru_cache(maxsize=100_000)
    def word(self, span: str) -> str:
        return self.letters(span)

    def letters(self, span: str) -> str:
        """The cheapest path through the span's lattice; a state is the last two letters.

        Letters on which all paths agree are put down as they come, so the work
        grows with the span's length and no faster.
        """
        paths, done = {(1, 1): (0.0, "")}, []
        previous = ""
        for place, sign in enumerate(span.lower(), 1):
            code = int(_codes(sign)[0])
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            moves = [(sign, code, 0.0)] + [(c, ALPHABET.index(c), DISGUISE_COST) for c in LOOK_ALIKES.get(sign, "")]
            for (a, b), (cost, text) in paths.items():
                options = [((b, c), cost + extra + self.cost[a, b, c], text + letter) for letter, c, extra in moves]
                if sign == previous or sign in " .-_*":
                    options.append(((a, b), cost + DISGUISE_COST, text))
                for state, total, now in options:
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, now
            paths, previous = reached, sign
            if place % SETTLE_EVERY == 0:
                agreed = commonprefix([text for _, text in paths.values()])
                done.append(agreed)
                paths = {state: (cost, text[len(agreed):]) for state, (cost, text) in paths.items()}
        return "".join(done) + min((cost + self.cost[a, b, 1], text) for (a, b), (cost, text) in paths.items())[1]

    def restore(self, text: str) -> str:
        """The text with its disguised spans read; all else stays."""
        out, done = [], 0
        for place in _suspects(text):
            if place >= done:
                begin = max(done, text.rfind(" ", done, place) + 1)
                reach = place + 2 * WORD_SPAN
                span = _DISGUISED.search(text, begin, reach)
                while span and span.end() > reach - 4 and reach < len(text):  # it may go on behind the part that was searched
                    reach += 2 * (reach - begin)
                    span = _DISGUISED.search(text, begin, reach)
                if span:
                    out += text[done:span.start()], (self.word if len(span[0]) <= WORD_SPAN else self.letters)(span[0])
                    done = span.end()
        return "".join((*out, text[done:]))


def _runs(text: str) -> np.ndarray:
    """Hash places of a text's words and runs of ``GRAM`` bytes; anything but letters counts as one space."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)
    raw = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, np.uint8(32))
    raw = raw[np.concatenate(([True], (raw[1:] != 32) | (raw[:-1] != 32)))]
    wide = raw.astype(np.uint64)
    code = np.zeros(max(len(raw) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        code = (code << np.uint64(8)) | wide[i:i + len(code)]
    hashes = np.concatenate((code * np.uint64(0x9E3779B97F4A7C15), word_hashes(raw.tobytes())[0]))
    return hashes >> np.uint64(64 - PLACES_LOG2)


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Log odds of runs by the labelled texts that hold them; fewer than two toxic texts prove nothing."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where((toxic >= 2) & (odds > 1), odds, 0).astype(np.float32)


def _features(evidence: np.ndarray) -> np.ndarray:
    """A constant, the strongest evidence, the mean of the eight strongest, and how many runs are strong."""
    found = np.sort(evidence[evidence > 0])[::-1]
    return np.array([1, found[:1].sum(), found[:8].sum() / 8, np.log1p(np.count_nonzero(found > 3))])


@dataclass(frozen=True)
class ToxicityModel:
    restorer: Restorer
    evidence: np.ndarray  # for each hash place
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        places = _runs(self.restorer.restore(text or ""))
        features = _features(self.evidence[np.unique(places[self.evidence[places] > 0])])
        return float(1 / (1 + np.exp(-features @ self.weights)))


def fit_toxicity_model(restorer: Restorer, texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Evidence from all rows; each row is weighed by what the others prove."""
    runs = [np.unique(_runs(restorer.restore(t))) for t in texts]
    held, sizes = np.zeros((2, 1 << PLACES_LOG2), np.float32), np.zeros(2)
    for places, mark in zip(runs, toxic, strict=True):
        held[mark, places] += 1
        sizes[mark] += 1
    x = np.array([_features(_evidence(held[1, places] - mark, held[0, places] - (1 - mark),
                                      sizes[1] - mark, sizes[0] - (1 - mark)))
                  for places, mark in zip(runs, toxic, strict=True)]).reshape(-1, 4)
    y, weights = np.array(toxic, float), np.zeros(4)
    for _ in range(30):  # Newton's steps for the penalised likelihood
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - 0.1 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return ToxicityModel(restorer, _evidence(held[1], held[0], sizes[1], sizes[0]), weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Character counts from all ``docs``; evidence from at most ``TRAINING_ROWS`` texts of each label.

    The rows are picked by a hash of their id.  Without labelled rows every
    text scores 0.5.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).filter("mark in (0, 1)")
    chosen = sample_of_each(marks, "mark", "id", TRAINING_ROWS, groups=2)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .filter(F.length("text") <= TRAINING_CHARS).join(F.broadcast(chosen), "id").orderBy("id").collect())
    return fit_toxicity_model(Restorer(count_trigrams(docs, text_col)), [r.text for r in rows], [r.mark for r in rows])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row, repeated ones too; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")
