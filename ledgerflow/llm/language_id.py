"""Language of whole texts by a string kernel.

Two texts are as similar as the sets of byte 2-, 3- and 4-grams in them (a
blended spectrum kernel on presence, normalised).  The Nyström method maps
texts by their kernel values with a few landmark texts, and kernel ridge
regression separates each language from the rest.  A batch of texts is scored
by one matrix product, since landmarks and regression weights multiply out to
one weight per gram and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import held_out, labelled_sample
from ledgerflow.llm.texts import joined_bytes, map_texts

GRAMS = (2, 3, 4)
#: Bits of the hash of each gram length.
BITS = 14
WIDTH = len(GRAMS) << BITS
#: Texts whose grams are held at once.
ROWS = 128
#: Labelled documents of each language that the model learns from, landmarks among them, and the ridge.
SAMPLE, LANDMARKS, RIDGE = 300, 60, 1e-2
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def gram_presence(texts: pa.Array) -> np.ndarray:
    """One row per text: which hashed grams it has. Case, digits and punctuation do not count."""
    data, offsets = joined_bytes(texts)
    code = _LETTERS[data].astype(np.uint32)
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    code[accented] += 0x20
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    seen = np.zeros((len(texts), WIDTH), np.uint8)
    for k, n in enumerate(GRAMS):
        if len(code) < n:
            break
        value = np.zeros(len(code) - n + 1, np.uint32)
        for i in range(n):
            value = value * np.uint32(257) + code[i:len(code) - n + 1 + i]
        inside = row[:len(value)] == row[n - 1:]
        column = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        seen[row[:len(value)][inside], column[inside] + (k << BITS)] = 1
    return seen


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def _shared_grams(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of grams that each row of ``a`` has in common with each row of ``b``, both packed."""
    counts = np.empty((len(a), len(b)))
    for j in range(0, len(b), ROWS):
        right = _unpacked(b[j:j + ROWS]).T
        for i in range(0, len(a), ROWS):
            counts[i:i + ROWS, j:j + ROWS] = _unpacked(a[i:i + ROWS]) @ right
    return counts


@dataclass
class LanguageModel:
    """Weights of every gram for each language."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
        """Learn from packed gram presence rows and their languages; the first rows of each language are landmarks.

        Only a few rows are unpacked at a time, so memory hardly grows with the number of languages.
        """
        names = sorted(set(labels))
        if not names:
            return cls([], np.zeros((WIDTH, 0), np.float32))
        label = np.array([names.index(x) for x in labels])
        size = np.sqrt(np.maximum(np.bitwise_count(bits).sum(1, dtype=np.float64), 1))
        chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
        marks = bits[chosen]
        kernel = _shared_grams(bits, marks) / size[:, None] / size[chosen]
        values, vectors = np.linalg.eigh(kernel[chosen])
        good = values > 1e-6 * max(values[-1], 1e-12)
        root = vectors[:, good] / np.sqrt(values[good])
        features = kernel @ root
        target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
        balance = 1 / np.bincount(label)[label][:, None]
        gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
        solved = np.linalg.solve(gram, features.T @ (target * balance))
        shares = (root @ solved) / size[chosen][:, None]
        weights = np.zeros((8 * bits.shape[1], len(names)))
        for i in range(0, len(marks), ROWS):
            weights += _unpacked(marks[i:i + ROWS]).T @ shares[i:i + ROWS]
        return cls(names, weights.astype(np.float32))

    def predict(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each row, and a score from 0 to 1."""
        size = np.sqrt(np.maximum(seen.sum(1, dtype=np.float32), 1))
        value = (seen.astype(np.float32) @ self.weights) / size[:, None]
        odds = np.exp(4 * (value - value.max(1, keepdims=True)))
        return value.argmax(1), odds.max(1) / odds.sum(1)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Fit a model on up to ``per_language`` documents of each language outside the held-out fold."""
    def make():
        def apply(batch: pa.RecordBatch) -> dict:
            bits = [np.packbits(gram_presence(batch.column("text").slice(i, ROWS)), axis=1)
                    for i in range(0, batch.num_rows, ROWS)]
            return {"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                    "grams": pa.array([r.tobytes() for b in bits for r in b], pa.binary())}
        return apply

    sample = labelled_sample(docs.where(F.col("text").isNotNull()), "lang", per_language)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = sorted(map_texts(texts, make, "doc_id long, label string, grams binary").collect())
    bits = np.frombuffer(b"".join(bytes(r.grams) for r in rows), np.uint8).reshape(len(rows), WIDTH // 8)
    return LanguageModel.fit(bits, [r.label for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language.  Repeated rows are predicted
    each; other columns of ``docs`` are ignored.
    """
    names, weights = model.names, model.weights

    def make():
        fitted = LanguageModel(names, weights)

        def apply(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text")
            lettered = np.array([bool(t) and any(map(str.isalpha, t)) and bool(names) for t in texts.to_pylist()])
            found, scores = [], []
            for i in range(0, len(texts) if names else 0, ROWS):
                best, score = fitted.predict(gram_presence(texts.slice(i, ROWS)))
                found += best.tolist()
                scores.append(score)
            named = [names[k] if ok else UNKNOWN for k, ok in zip(found, lettered)] if names else [UNKNOWN] * len(texts)
            score = np.concatenate(scores) if scores else np.zeros(len(texts))
            return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": named,
                    "score": np.where(lettered, score, 0.0).astype(np.float64)}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    return map_texts(rows, make, "doc_id long, held_out boolean, lang_pred string, score double")
