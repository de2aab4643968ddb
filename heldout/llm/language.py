"""Language identification with string kernels.

Two texts are similar as far as they hold the same byte n-grams (2 to 4 bytes
of the lower-cased UTF-8 text, presence only, each length normalised on its
own): a blended-spectrum kernel.  A Nystroem approximation over landmark texts
and one ridge regression per language against the rest give the classifier.
N-grams are hashed to a fixed number of places, so the kernel is a product of
presence vectors, landmarks and regression weights fold into one matrix, and a
block of whole texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.sampling import sample_of_each
from heldout.llm.shingles import mix

LENGTHS = (2, 3, 4)
PLACES = 1 << 13  # hashed n-grams of each length
BLOCK_TEXTS = 64

#: Labelled rows to learn from, for each of the commonest languages; longer texts are not sampled.
TRAINING_ROWS = 400
MOST_LANGUAGES = 250
TRAINING_CHARS = 20_000
LANDMARKS = 256
RIDGE = 1e-3

UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_presence(texts: Sequence[str]) -> np.ndarray:
    """One row per whole text: which n-grams it has, scaled to length 1 for each n-gram length."""
    out = np.zeros((len(texts), len(LENGTHS) * PLACES), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8).astype(np.uint32)
        for k, n in enumerate(LENGTHS):
            code = np.zeros(max(len(raw) - n + 1, 0), np.uint32)
            for i in range(n):
                code = (code << np.uint32(8)) | raw[i:i + len(code)]
            part = row[k * PLACES:(k + 1) * PLACES]
            part[(code * np.uint32(0x9E3779B1)) >> np.uint32(19)] = 1
            part /= max(np.sqrt(part.sum()), 1)
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # n-gram places by languages

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """A share for each language, adding up to 1 for each text."""
        margins = 4 * (ngram_presence(texts) @ self.weights)
        shares = np.exp(margins - margins.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def fit_language_model(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    """Ridge regression of +1 (its language) and -1 (another) on kernels with landmark texts."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((len(LENGTHS) * PLACES, 0), np.float32))
    seen = ngram_presence(texts)
    order = np.argsort(mix(np.arange(len(texts), dtype=np.uint64)))
    landmarks = seen[order[:LANDMARKS]]
    kernel, among = (seen @ landmarks.T).astype(float), (landmarks @ landmarks.T).astype(float)
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    left = kernel.T @ kernel + RIDGE * len(texts) * among + 1e-8 * np.eye(len(landmarks))
    return LanguageModel(names, (landmarks.T @ np.linalg.solve(left, kernel.T @ wanted)).astype(np.float32))


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit on at most ``TRAINING_ROWS`` texts of each of the ``MOST_LANGUAGES`` commonest languages, drawn by a hash of their id."""
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .filter(F.col("lang").isNotNull() & F.length("text").between(1, TRAINING_CHARS)))
    chosen = sample_of_each(rows, "lang", "id", TRAINING_ROWS, MOST_LANGUAGES).select("id")
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").orderBy("id").collect()
    sample = [r for r in sample if has_letter(r.text)]
    return fit_language_model([r.text for r in sample], [r.lang for r in sample])


def _predict(model: LanguageModel, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    readable = [i for i, t in enumerate(texts) if has_letter(t)] if model.languages else []
    for first in range(0, len(readable), BLOCK_TEXTS):
        block = readable[first:first + BLOCK_TEXTS]
        scores = model.scores([texts[i] for i in block])
        best[block] = scores.max(axis=1)
        for i, k in zip(block, scores.argmax(axis=1), strict=True):
            names[i] = model.languages[k]
    return names, best


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    A text that is null or has no letter gets ``und`` and a score of 0, and so
    does every text if the model has learned no language.  Repeated rows each
    get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, best = _predict(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best)],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(label, "doc_id long, lang_pred string, score double"))


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in a language the model can tell, all columns unchanged.

    If the model has learned no language, every text with a letter stays.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            if shared.value.languages:
                stays = [name != UNDETERMINED for name in _predict(shared.value, texts)[0]]
            else:
                stays = [has_letter(text) for text in texts]
            yield batch.filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
