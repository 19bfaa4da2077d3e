"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by the vocabulary's split pattern, and no merge crosses from one
piece to the next.  Where a piece is not a token itself, its neighbours of lowest
rank merge until none can.  Many short pieces do this side by side, and each looks
through all its pairs every time.  The bytes of longer pieces form a linked list.  Positions whose neighbours can merge wait in one bucket per merge rank; a
two-level bitmap tells the lowest rank with a bucket.  A merge changes at most
two other pairs, so even a piece of many thousand bytes takes little more than
linear time.  Entries that a merge has outdated stay in their bucket and are
skipped when their turn comes.  Many pieces share one queue, since the order
within each stays the same.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerflow.llm.texts import kept_in_worker, map_texts, sliced

#: The split pattern that the public byte-level vocabularies of about 50,000 tokens share.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches of text whose tokens a worker remembers, and the bytes of tokens of one batch after which it forgets them.
KEPT_UNITS, LONG_TEXT = 800_000, 20_000_000
#: Tokens that are decoded at a time; each takes some 40 bytes as a Python number in a list.
DECODED_TOKENS = 1 << 18
#: Higher than any rank.
NO_RANK = np.int32((1 << 31) - 1)
#: Bytes up to which a piece is searched as a whole for its next merge, which takes less time than a queue.
SHORT_PIECE = 64
#: Bytes of pieces that share a queue, beyond which no further piece joins.
QUEUE_BYTES = 1 << 18
#: Bits in a word of the lower bitmap.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
#: Spaces before a visible character always start a piece, so what lies between two of them is remembered as a whole.
_UNITS = re.compile(r"(?= \S)")


class ByteVocabulary:
    """Tokens by their bytes; a token's number is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        # White space is what Unicode calls so; the separators U+001C to U+001F are not.
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.names = {i: name for name, i in ranks.items()}
        # Every two tokens that together are a token, as one number, and that token.
        pairs = sorted((ranks[name[:i]] << 32 | ranks[name[i:]], token) for name, token in ranks.items()
                       for i in range(1, len(name)) if name[:i] in ranks and name[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_tokens = np.array([token for _, token in pairs] + [NO_RANK], np.int32)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.byte_pairs = self._pair_ranks(self.bytes[:, None], self.bytes[None, :])

    @classmethod
    def parse(cls, data: bytes, pattern: str = PATTERN) -> ByteVocabulary:
        """From a file with a token in base64 and its number on each line."""
        return cls({base64.b64decode(token): int(number) for token, number in map(bytes.split, data.splitlines())}, pattern)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank with which each two neighbours merge; ``NO_RANK`` where they cannot."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.pair_tokens[at], NO_RANK)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """What :meth:`merge` gives, for pieces of a few bytes: those with equally many symbols merge one pair each at once."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, starts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths
        longest = int(lengths.max(initial=0))
        found = [b""] * len(pieces)
        rows = np.zeros(0, np.int64)
        tokens, wanted = np.zeros((0, longest), np.int32), np.zeros((0, max(longest - 1, 0)), np.int32)
        for size in range(longest, 0, -1):
            new = np.flatnonzero(lengths == size)
            given = data[starts[new, None] + np.arange(size)]
            rows, tokens = np.concatenate([rows, new]), np.concatenate([tokens, self.bytes[given]])
            wanted = np.concatenate([wanted, self.byte_pairs[given[:, :-1], given[:, 1:]]])
            # The first of the lowest ranks merges.
            at = wanted.argmin(axis=1) if size > 1 else np.zeros(len(rows), np.int64)
            lowest = wanted[np.arange(len(rows)), at] if size > 1 else np.full(len(rows), NO_RANK)
            done, rest = np.flatnonzero(lowest == NO_RANK), np.flatnonzero(lowest != NO_RANK)
            ids = tokens[done].astype("<i4").tobytes()
            for i, row in enumerate(rows[done].tolist()):
                found[row] = ids[4 * size * i:4 * size * (i + 1)]
            rows, tokens, wanted, at, each = rows[rest], tokens[rest], wanted[rest], at[rest], np.arange(len(rest))
            tokens[each, at] = lowest[rest]
            tokens = tokens[np.arange(size) != at[:, None] + 1].reshape(len(rest), size - 1)
            wanted = wanted[np.arange(size - 1) != at[:, None]].reshape(len(rest), max(size - 2, 0))
            for i, left in ((each[at > 0], at[at > 0] - 1), (each[at < size - 2], at[at < size - 2])):
                wanted[i, left] = self._pair_ranks(tokens[i, left], tokens[i, left + 1])
        return found

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Tokens of each piece of a split, as little-endian 32-bit numbers."""
        ranks, text = self.ranks.get, b"".join(pieces)
        size, stops = len(text), list(accumulate(map(len, pieces)))
        end = list(range(1, size + 2))
        # The symbol before each; -1 where a piece starts, and behind the last one.
        before = list(range(-1, size))
        # The rank with which the symbol at a position merges into the next one; None where it cannot, or is gone.
        wanted = [ranks(text[i:i + 2]) for i in range(size)]
        for stop in stops:
            before[stop], wanted[stop - 1] = -1, None
        tokens = [self.ranks[text[i:i + 1]] for i in range(size)]
        # Positions by rank. A bit in ``words`` tells that a rank has a bucket, a bit in ``top`` that a word is not 0.
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        top = 0
        for at, rank in enumerate(wanted):
            if rank is not None:
                buckets.setdefault(rank, []).append(at)
        for rank in buckets:
            word = rank >> WORD_BITS
            words[word] = words.get(word, 0) | 1 << (rank & WORD_MASK)
            top |= 1 << word
        while top:
            # The first bit set is the lowest rank; its leftmost position merges first.
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            lowest = rank
            while bucket and lowest == rank:
                at = heappop(bucket)
                if wanted[at] != rank:
                    continue
                gone = end[at]
                end[at] = after = end[gone]
                tokens[at], tokens[gone] = rank, -1
                wanted[at] = wanted[gone] = None
                left = before[at]
                fresh = [(left, after)] if left >= 0 else []
                if before[after] >= 0:
                    before[after] = at
                    fresh.append((at, end[after]))
                for start, stop in fresh:
                    wanted[start] = new = ranks(text[start:stop])
                    if new is None:
                        continue
                    if new in buckets:
                        heappush(buckets[new], start)
                    else:
                        buckets[new] = [start]
                        word = new >> WORD_BITS
                        words[word] = words.get(word, 0) | 1 << (new & WORD_MASK)
                        top |= 1 << word
                    if new < lowest:
                        lowest = new
            if not bucket:
                del buckets[rank]
                word = rank >> WORD_BITS
                words[word] ^= 1 << (rank & WORD_MASK)
                if not words[word]:
                    top ^= 1 << word
        found = np.array(tokens, "<i4")
        ends = np.concatenate([[0], np.cumsum(found >= 0)])[[0, *stops]] * 4
        data = found[found >= 0].tobytes()
        return [data[a:b] for a, b in pairwise(ends.tolist())]


def _vocabulary(path: str, pattern: str):
    """A function that gives each worker the vocabulary of a file, read once where the job is submitted."""
    with open(path, "rb") as file:
        data = file.read()
    key = f"bytes {zlib.crc32(data)} {pattern}"
    return lambda: kept_in_worker(key, lambda: (ByteVocabulary.parse(data, pattern), {}))


def encode_texts(docs: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, the ``tokens`` (array of int) of every whole text, and ``ids``, the same as little-endian 32-bit numbers.

    ``path`` names a vocabulary file with a token in base64 and its number on
    each line, which must hold all 256 single bytes.  No special tokens are
    added, and their names inside a text are ordinary text.  Null and empty
    texts have no tokens.  Repeated rows are encoded each; other columns of
    ``docs`` are ignored.
    """
    load = _vocabulary(path, pattern)

    def make():
        vocabulary, known = load()

        def learn(units: list[str]) -> None:
            """Remember the tokens of text units, and of the pieces in them."""
            cut = [vocabulary.split.findall(u) for u in units]
            short: dict[str, bytes] = {}
            waiting, size = [], 0
            for piece in {p for pieces in cut for p in pieces if p not in known}:
                data = piece.encode()
                if data in vocabulary.ranks:
                    known[piece] = vocabulary.ranks[data].to_bytes(4, "little")
                    continue
                if len(data) <= SHORT_PIECE:
                    short[piece] = data
                    continue
                waiting.append((piece, data))
                size += len(data)
                if size >= QUEUE_BYTES:
                    known.update(zip([p for p, _ in waiting], vocabulary.merge([d for _, d in waiting])))
                    waiting, size = [], 0
            known.update(zip([p for p, _ in waiting], vocabulary.merge([d for _, d in waiting])))
            known.update(zip(short, vocabulary.merge_short(list(short.values()))))
            for unit, pieces in zip(units, cut):
                known[unit] = b"".join([known[p] for p in pieces])

        def apply(batch: pa.RecordBatch) -> dict:
            texts = [_UNITS.split(text or "") for text in batch.column("text").to_pylist()]
            learn([u for u in set().union(*texts) if u not in known])
            parts = [b"".join([known[u] for u in units]) for units in texts]
            if len(known) > KEPT_UNITS or sum(map(len, parts)) > LONG_TEXT:
                known.clear()
            ends = np.cumsum([0, *[len(p) // 4 for p in parts]])
            tokens = pa.array(np.frombuffer(b"".join(parts), "<i4"), pa.int32())
            return {"doc_id": batch.column("doc_id"), "ids": pa.array(parts, pa.binary()),
                    "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(rows, make, "doc_id long, tokens array<int>, ids binary")


def decode_tokens(encoded: DataFrame, path: str) -> DataFrame:
    """The columns of ``encoded`` and ``data``, the bytes that its ``tokens`` stand for.

    Null ``tokens`` have null ``data``; a number without a token is an error.
    Tokens may end inside a character, so the bytes need not be a whole text.
    """
    load = _vocabulary(path, PATTERN)
    rows = encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c != "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = load()[0].names
        for batch in sliced(batches, "tokens", DECODED_TOKENS):
            data = [None if t is None else b"".join(map(names.__getitem__, t)) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             names=[*batch.schema.names, "data"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("data", BinaryType())]))
