"""Token counts of whole texts under a byte-pair vocabulary with ``▁`` for spaces.

A text is split where no piece of the vocabulary can reach across: before every
run of spaces.  The distinct words of a few megabytes of text become one ragged
numpy array of symbols.  In each step every word merges all occurrences of its
lowest-ranked pair, all words at once; what is left at the end is counted.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import byte_lengths, kept_in_worker, map_texts

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
#: Words whose counts a task remembers, and the longest of them.
KEPT_WORDS, KEPT_CHARS = 800_000, 40
_UNITS = re.compile(" +[^ ]*")


def words(text: str) -> list[str]:
    """The units of a text, each without the one space that stands before it."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] == " " or "  " in text:
        return [x[1:] for x in _UNITS.findall(" " + text)]
    return text.split(" ")


class PieceCounter:
    """Counts the pieces of words; made from the bytes of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(pieces.get_piece_size())
               if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i))]
        names = {pieces.id_to_piece(i): i for i in ids}
        scores = {i: pieces.get_score(i) for i in ids}
        self.chars = np.full(0x110000, -1, np.int32)
        for name, i in names.items():
            if len(name) == 1:
                self.chars[ord(name)] = i
        # Runs of spaces share one score, below all others: they merge last, from the left.
        self.runs = {len(n) for n in names if len(n) > 1 and not n.strip(SPACE)}
        self.size = pieces.get_piece_size()
        order = sorted((i for n, i in names.items() if n.strip(SPACE) or len(n) == 1), key=lambda i: -scores[i])
        self.piece = np.array(order, np.int32)
        rank = {i: r for r, i in enumerate(order)}
        pairs = {names[n[:k]] * self.size + names[n[k:]]: rank[i] for n, i in names.items() if n.strip(SPACE)
                 for k in range(1, len(n)) if n[:k] in names and n[k:] in names}
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.space_run = lru_cache(None)(self._space_run)

    def _space_run(self, n: int) -> int:
        """Pieces that a run of n spaces becomes."""
        longest = max(self.runs, default=1)
        if n > 4 * longest:
            whole = n // longest - 3
            return whole + self.space_run(n - whole * longest)
        parts = [1] * n
        while (i := next((i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in self.runs), -1)) >= 0:
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return len(parts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER)

    def count(self, units: list[str]) -> np.ndarray:
        """Number of pieces of each word, as :func:`words` gives them."""
        total = np.zeros(len(units), np.int64)
        if not units:
            return total
        spelled = [SPACE + u.replace(" ", SPACE) for u in units]
        codes = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(units)), [len(s) for s in spelled])
        symbol = self.chars[codes]
        # A character without a piece becomes its UTF-8 bytes.
        unknown = symbol < 0
        extra = (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        total += np.bincount(word[unknown], extra[unknown], len(units)).astype(np.int64)
        rank = np.full(len(symbol), NEVER, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(word)]]))
            best = np.minimum.reduceat(rank, starts)
            done = best == NEVER
            if done.any():
                self._finish(symbol, word, np.repeat(done, sizes), total)
                keep = np.repeat(~done, sizes)
                symbol, word, rank = symbol[keep], word[keep], rank[keep]
                best, sizes = best[~done], sizes[~done]
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of pairs that overlap, every second one counts, from the left.
            fresh = np.concatenate([[True], np.diff(chosen) != 1])
            first = chosen[np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))]
            chosen = chosen[(chosen - first) % 2 == 0]
            symbol = symbol.copy()
            symbol[chosen] = self.piece[rank[chosen]]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            merged = chosen - np.arange(len(chosen))
            touched = np.unique(np.concatenate([merged, np.maximum(merged - 1, 0)]))
            after = np.minimum(touched + 1, len(word) - 1)
            paired = (after > touched) & (word[after] == word[touched])
            rank[touched] = NEVER
            touched = touched[paired]
            rank[touched] = self._rank(symbol[touched], symbol[touched + 1])
        return total

    def _finish(self, symbol: np.ndarray, word: np.ndarray, done: np.ndarray, total: np.ndarray) -> None:
        """Add the symbols of finished words to their totals; runs of single spaces merge here."""
        symbol, word = symbol[done], word[done]
        total += np.bincount(word, minlength=len(total))
        space = symbol == self.chars[ord(SPACE)]
        follows = np.flatnonzero(space[1:] & space[:-1] & (word[1:] == word[:-1])) + 1
        if len(follows):
            for run in np.split(follows, np.flatnonzero(np.diff(follows) != 1) + 1):
                total[word[run[0]]] += self.space_run(len(run) + 1) - len(run) - 1


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, without begin or end tokens.

    ``model_path`` names a sentencepiece BPE model, read once where the job is
    submitted.  ``over_limit`` says that a text has more than ``limit`` tokens.
    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows are counted
    each; other columns of ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def make():
        counter, known = kept_in_worker(f"pieces {zlib.crc32(model)}", lambda: (PieceCounter(model), {}))

        def apply(batch: pa.RecordBatch) -> dict:
            split = [words(x) for x in batch.column("text").to_pylist()]
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, counter.count(new).tolist()))
            counts = np.fromiter((sum(map(known.__getitem__, x)) for x in split), np.int64, len(split))
            for x in new:
                if len(x) > KEPT_CHARS:
                    del known[x]
            if len(known) > KEPT_WORDS:
                known.clear()
            return {"doc_id": batch.column("doc_id"), "n_bytes": byte_lengths(batch.column("text")),
                    "n_tokens": counts, "over_limit": counts > limit}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(rows, make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
