"""Document quality from line labels of a linear-chain conditional random field.

Every line of a text is good or bad.  Features are what the line is made of,
whether it repeats an earlier line or its own words, and what the lines before and after look
like.  The chain's transition weights let neighbouring lines agree.  The
forward-backward probabilities of good lines, weighted by line length, average
to the document's quality, which a logistic curve turns into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import held_out, labelled_sample
from ledgerflow.llm.texts import joined_bytes, map_texts, span_hashes, word_spans

#: Labelled documents of each label that the model learns from, and the most lines that such a document may have.
SAMPLE, SAMPLE_LINES = 1500, 400
KEEP_SCORE = 0.7

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[0x80:] = _LOWER
_KIND[ord("a"):ord("z") + 1] = _LOWER
_KIND[ord("A"):ord("Z") + 1] = _UPPER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[[9, 11, 12, 13, 32]] = _SPACE
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = _STOP

#: Limits between the bins of each share, and of the line's length in bytes.
_SHARES = np.array([0.004, 0.02, 0.05, 0.1, 0.2, 0.4])
_LENGTHS = np.array([1, 8, 32, 128, 512, 2048])
_WORD_LENGTHS = np.array([1, 3, 4, 5, 6, 8, 12])
#: Feature columns and the number of bins in each; the last four describe the neighbours, 7 where there is none.
BINS = (7, 7, 7, 7, 7, 8, 2, 7, 8, 8, 8, 8)
STARTS = np.concatenate([[0], np.cumsum(BINS)[:-1]])
WIDTH = sum(BINS)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature bins of all lines of the texts, the lines' lengths, and each text's number of lines."""
    data, offsets = joined_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    lines = np.bincount(np.searchsorted(offsets[1:], breaks, side="right"), minlength=len(texts)) + 1
    doc = np.repeat(np.arange(len(texts)), lines)
    length = ends - starts
    kind = _KIND[data]

    def count(k: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int32)])
        return sums[starts + length] - sums[starts]

    letters, upper, spaces = count(_LOWER), count(_UPPER), count(_SPACE)
    size = np.maximum(length, 1)
    columns = [np.searchsorted(_SHARES, count(k) / size, side="right") for k in (_SYMBOL, _DIGIT, _STOP)]
    columns.append(np.searchsorted(_SHARES, upper / np.maximum(letters + upper, 1), side="right"))
    columns.append(np.minimum(np.searchsorted(_LENGTHS, length, side="right"), 6))
    columns.append(np.minimum(np.searchsorted(_WORD_LENGTHS, (length - spaces) / (spaces + 1), side="right"), 7))
    marks = span_hashes(data, starts, starts + length)
    order = np.lexsort([np.arange(len(doc)), marks, doc])
    again = np.zeros(len(doc), np.int64)
    again[order[1:]] = ((marks[order[1:]] == marks[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
                        & (length[order[1:]] > 0))
    columns.append(again)
    words, word_ends = word_spans(data, offsets)
    marks = span_hashes(data, words, word_ends)
    line = np.searchsorted(starts, words, side="right") - 1
    echo = (marks[1:] == marks[:-1]) & (line[1:] == line[:-1])
    echoes = np.bincount(line[1:][echo], minlength=len(doc)) / np.maximum(np.bincount(line, minlength=len(doc)), 1)
    columns.append(np.searchsorted(_SHARES, echoes, side="right"))
    same = doc[1:] == doc[:-1]
    for source in (columns[0], columns[3]):
        before, after = np.full(len(doc), 7), np.full(len(doc), 7)
        before[1:][same] = source[:-1][same]
        after[:-1][same] = source[1:][same]
        columns += [before, after]
    return np.stack(columns, 1).astype(np.uint8), length, lines


def marginals(emission: np.ndarray, change: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward on many chains at once.

    ``emission`` holds each line's score of being good against bad, ``change``
    the 2 x 2 transition scores, ``lines`` the chains' lengths.  Returns each
    line's probability of good, and the expected transitions of all chains.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    alive = np.searchsorted(-lines[order], -np.arange(int(lines.max(initial=0))), side="left")
    score = np.stack([np.zeros(len(emission)), emission], 1)
    weight = np.exp(score - score.max(1, keepdims=True))
    step = np.exp(change - change.max())
    forward, backward = np.zeros_like(weight), np.ones_like(weight)
    for t, n in enumerate(alive):
        at = first[:n] + t
        value = weight[at] if t == 0 else (forward[at - 1] @ step) * weight[at]
        forward[at] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        ahead = weight[at] * backward[at]
        value = ahead @ step.T
        backward[at - 1] = value / value.sum(1, keepdims=True)
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineModel:
    """Weights of the line features, of the transitions, and of the curve from mean probability to score."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def document_means(self, bins: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines, per document."""
        good, _ = marginals(self.weights[bins + STARTS].sum(1), self.change, lines)
        doc = np.repeat(np.arange(len(lines)), lines)
        size = np.maximum(length, 1)
        return np.bincount(doc, good * size, len(lines)) / np.maximum(np.bincount(doc, size, len(lines)), 1)

    def scores(self, means: np.ndarray) -> np.ndarray:
        means = np.clip(means, 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(means / (1 - means)) + self.shift, -50, 50)))

    @classmethod
    def fit(cls, bins: np.ndarray, length: np.ndarray, lines: np.ndarray, label: np.ndarray,
            rounds: int = 200, ridge: float = 0.005) -> LineModel:
        """Maximise the penalised likelihood of lines that are labelled like their documents."""
        model = cls(np.zeros(WIDTH), np.zeros((2, 2)))
        if len(set(label.tolist())) < 2:
            model.shift = 5.0 if label.all() else -5.0
            return model
        target = np.repeat(label, lines).astype(float)
        pairs = np.zeros((2, 2))
        for k in (0, 1):
            pairs[k, k] = (lines[label == k] - 1).sum()
        moment = [np.zeros(WIDTH), np.zeros((2, 2))]
        square = [np.zeros(WIDTH), np.zeros((2, 2))]
        index = bins + STARTS
        for n in range(1, rounds + 1):
            good, expected = marginals(model.weights[index].sum(1), model.change, lines)
            slope = np.bincount(index.ravel(), np.repeat(target - good, len(BINS)), WIDTH)
            slopes = [slope / len(target) - ridge * 0.1 * model.weights,
                      (pairs - expected) / max(pairs.sum(), 1) - ridge * model.change]
            for k, (value, g) in enumerate(zip((model.weights, model.change), slopes)):
                moment[k] = 0.9 * moment[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                value += 0.1 * (moment[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)
        means = np.clip(model.document_means(bins, length, lines), 1e-9, 1 - 1e-9)
        x = np.stack([np.log(means / (1 - means)), np.ones(len(means))], 1)
        curve = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = x.T @ (label - p) - 0.5 * (curve - [1.0, 0.0])
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2)
            curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
        model.slope, model.shift = max(float(curve[0]), 0.05), float(curve[1])
        return model


def fit_line_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> LineModel:
    """Fit a model on up to ``per_label`` documents of each quality label outside the held-out fold.

    Sampled documents without text or with more than ``SAMPLE_LINES`` lines are
    left out of the fit; all documents can be scored.
    """
    def make():
        def apply(batch: pa.RecordBatch) -> dict:
            bins, length, lines = line_features(batch.column("text"))
            ends = np.cumsum(lines)
            return {"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                    "bins": pa.array([bins[b - n:b].tobytes() for b, n in zip(ends, lines)], pa.binary()),
                    "length": pa.array([length[b - n:b].astype("<i8").tobytes() for b, n in zip(ends, lines)],
                                       pa.binary())}
        return apply

    sample = labelled_sample(labels, "quality", per_label)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        (F.length("text") > 0) & (F.length(F.regexp_replace("text", "[^\n]", "")) < SAMPLE_LINES))
    rows = sorted(map_texts(texts.join(F.broadcast(sample), "doc_id"), make,
                            "doc_id long, label int, bins binary, length binary").collect())
    bins = np.frombuffer(b"".join(bytes(r.bins) for r in rows), np.uint8).reshape(-1, len(BINS))
    length = np.frombuffer(b"".join(bytes(r.length) for r in rows), "<i8")
    lines = np.array([len(r.length) // 8 for r in rows], np.int64)
    return LineModel.fit(bins, length, lines, np.array([int(r.label > 0) for r in rows], np.int64))


def _scores(model: LineModel, texts: pa.Array) -> np.ndarray:
    """Scores of whole texts; those without text have 0."""
    bins, length, lines = line_features(texts)
    score = model.scores(model.document_means(bins, length, lines))
    filled = np.bincount(np.repeat(np.arange(len(lines)), lines), length, len(lines)) > 0
    return np.where(filled, score, 0.0)


def score_quality(docs: DataFrame, model: LineModel, keep: float = KEEP_SCORE) -> DataFrame:
    """Quality of every whole text: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    ``predicted`` is 1 for scores of ``keep`` or more.  Null and empty texts
    score 0.  Repeated rows are scored each; other columns are ignored.
    """
    parts = (model.weights, model.change, model.slope, model.shift)

    def make():
        fitted = LineModel(*parts)

        def apply(batch: pa.RecordBatch) -> dict:
            score = _scores(fitted, batch.column("text"))
            return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score,
                    "predicted": (score >= keep).astype(np.int32)}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    return map_texts(rows, make, "doc_id long, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, model: LineModel, keep: float = KEEP_SCORE) -> DataFrame:
    """The documents that score ``keep`` or more, with all their columns as they are."""
    fields = docs.schema.fields
    parts = (model.weights, model.change, model.slope, model.shift)

    def make():
        fitted = LineModel(*parts)

        def apply(batch: pa.RecordBatch) -> dict:
            good = batch.filter(pa.array(_scores(fitted, batch.column("text")) >= keep))
            return {f.name: good.column(f.name) for f in fields}
        return apply

    return map_texts(docs, make, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields))
