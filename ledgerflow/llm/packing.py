"""Packing of documents into training sequences of a fixed length.

Documents keep their order.  Their token ids form one stream per task, and the
sequences are windows of that stream.  A window may end after a document, after
a sentence or, at a higher price, after a part of one.  Dynamic programming chooses the ends with the least padding
plus penalties for documents that are cut; a monotone queue holds the window's
candidates, so each possible end costs constant time.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import BLANK, arrow_schema, joined_bytes, kept_in_worker, sliced

SEQUENCE = 2048
#: Cost, in tokens of padding, of ending a window inside a document: after a sentence, after a comma or the like, and
#: anywhere in a long text without either.
SENTENCE_CUT, CLAUSE_CUT, FORCED_CUT = 4, 12, 64
#: Ids that are packed together; what does not fill a window goes on with the next ones.
CHUNK = 1 << 20
KEPT_WORDS, KEPT_CHARS = 800_000, 40
#: Bytes of texts that are cut into words at a time; each word's place, code and ids take several times its length.
ENCODED_BYTES = 1 << 19
#: New words that the tokenizer gets at a time.
NEW_WORDS = 5000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


#: ASCII bytes that are letters, and those that are neither letters nor white space.
LETTER, OTHER = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
OTHER[:128] = ~LETTER[:128] & ~BLANK[:128]
#: Words that are one piece, and that lower-casing and composing of accents leave alone.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the n + 1 bounds of the texts among them.

    Words end at white space and where ASCII letters meet other ASCII characters.
    An apostrophe stays with what follows it, since ``'s`` and the like are tokens
    of their own.  ASCII capitals become small, unless the next character could
    be an accent of theirs.  Texts that may hold special tokens are only cut at
    white space.
    """
    data, offsets = joined_bytes(texts)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(offsets), np.int64)
    filled, letter, other = ~BLANK[data], LETTER[data], OTHER[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = (letter[:-1] & other[1:]) | (other[:-1] & (data[:-1] != ord("'")) & letter[1:])
    small = letter & (data < ord("a"))
    small[:-1] &= data[1:] < 128
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for i in np.unique(np.searchsorted(offsets, special, side="right") - 1).tolist():
        cut[offsets[i]:offsets[i + 1]] = small[offsets[i]:offsets[i + 1]] = False
    cut[1:] |= ~filled[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut & filled)
    places = np.append(np.cumsum(filled, dtype=np.int32)[starts] - 1, np.count_nonzero(filled)).astype(np.int32)
    kept = (data + (small * np.uint8(32)))[filled]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(kept))
    return words, np.searchsorted(starts, offsets)


class WordEncoder:
    """Ids of texts by a tokenizer file; each word is encoded once.

    The tokenizer must lower-case, split at white space and between letters and
    other characters, and merge the bytes of each piece.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        #: What a cut after each id costs; -1 where none is allowed.
        self.cut_costs = np.full(self.tokenizer.get_vocab_size(), -1, np.int32)
        for piece, i in self.tokenizer.get_vocab().items():
            if piece.endswith("</w>"):
                last = piece.removesuffix("</w>")[-1:]
                self.cut_costs[i] = SENTENCE_CUT if last in ".!?" and last else CLAUSE_CUT if last in ",;:|" and last else -1

    def _learn(self, new: list[str]) -> None:
        """Encode words that are not known yet."""
        rest = []
        for w in new:
            if PLAIN_WORD(w):
                name = w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_NAMES)
                self.known[w] = array("I", [t.id for t in self.model.tokenize(name)]).tobytes()
            else:
                rest.append(w)
        # What the tokenizer returns takes far more memory than the ids.
        for start in range(0, len(rest), NEW_WORDS):
            some = rest[start:start + NEW_WORDS]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            word = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
            bounds = np.searchsorted(word, np.arange(len(some) + 1)).tolist()
            data = ids.tobytes()
            self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(some, bounds, bounds[1:]))

    def encode(self, texts: pa.Array | list[str | None], last_id: int) -> list[np.ndarray]:
        """Ids of each text and ``last_id`` after them."""
        words, bounds = _words(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        self._learn(new)
        found = [*map(self.known.__getitem__, distinct), np.array([last_id], "<u4").tobytes()]
        for w in new:
            if len(w) > KEPT_CHARS:
                del self.known[w]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        # Each text's words, and the last id as one more, are looked up in the ids of the distinct words.
        codes = np.insert(coded.indices.to_numpy(), bounds[1:], len(distinct))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, counts = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(begins[codes] - ends + counts, counts)]
        stops = ends[bounds[1:] + np.arange(len(texts))].tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]


def window_ends(cuts: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """The cheapest chain of window ends through a stream of ids.

    ``cuts`` are the places, ascending from 0, where a window may end, no two
    neighbours further apart than ``size``; ``costs`` their penalties.  Windows
    hold at most ``size`` ids.  The chain ends in the last ``size`` places.
    """
    places, penalties = cuts.tolist(), costs.tolist()
    best, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (cost so far plus place, index), ascending
    first = 0
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - size:
            queue.popleft()
        value, i = queue[0]
        best[j] = cost = value + size - here + penalties[j]
        back[j] = i
        value = cost + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    while places[first] < places[-1] - size:
        first += 1
    j = min(range(max(first, 1), len(places)), key=lambda k: (best[k], -k)) if len(places) > 1 else 0
    ends = []
    while j:
        ends.append(places[j])
        j = back[j]
    return ends[::-1]


def _cuts(ids: np.ndarray, doc_ends: np.ndarray, cut_costs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and their penalties."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[1:] = cut_costs[ids]
    cost[doc_ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    wide = np.flatnonzero(np.diff(places) > size)
    forced = [np.arange(places[i] + size, places[i + 1], size) for i in wide]
    for more in forced:
        cost[more] = FORCED_CUT
    places = np.flatnonzero(cost >= 0) if forced else places
    return places, cost[places]


def _pieces(docs: list, ends: list[int], sequence: int) -> Iterator[tuple]:
    """Rows of the windows that end at ``ends``; each document is [doc_id, ids, ids already packed]."""
    at, k = 0, 0
    for end in ends:
        offset = 0
        while at < end:
            doc = docs[k]
            n = min(len(doc[1]) - doc[2], end - at)
            piece = doc[1][doc[2]:doc[2] + n]
            yield doc[0], doc[2], n, zlib.crc32(piece.tobytes()), len(doc[1]), sequence, offset
            doc[2] += n
            at, offset = at + n, offset + n
            k += doc[2] == len(doc[1])
        sequence += 1
    del docs[:k]


def pack_documents(docs: DataFrame, tokenizer_path: str, last_id: int = 1, size: int = SEQUENCE) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, one row per piece of a document.

    ``tokenizer_path`` names a tokenizer file whose pre-tokenizer splits at
    white space; it is read once where the job is submitted.  A document is its
    ids followed by ``last_id``; null and empty texts are ``last_id`` alone.
    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence.  Each task packs the documents that it reads, in
    their order, so texts are not shuffled.  The rest at a task's end is cut to
    powers of two, which need no padding.  Repeated rows are packed each; other
    columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    target = arrow_schema(SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words {zlib.crc32(definition.encode())}", lambda: WordEncoder(definition))
        waiting: list = []
        held = 0
        sequence = TaskContext.get().partitionId() << 36

        def pack(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            ids = np.concatenate([d[1][d[2]:] for d in waiting])
            doc_ends = np.cumsum([len(d[1]) - d[2] for d in waiting])
            ends = window_ends(*_cuts(ids, doc_ends, encoder.cut_costs, size), size)
            if last:
                rest = held - (ends[-2] if len(ends) > 1 else 0)
                if rest <= size or ends[-1] == held:
                    ends = ends[:-1]
                at = ends[-1] if ends else 0
                while at < held:
                    at += min(size, 1 << ((held - at).bit_length() - 1))
                    ends.append(at)
            rows = list(_pieces(waiting, ends, sequence))
            sequence += len(ends)
            held -= ends[-1]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

        for batch in sliced(batches, "text"):
            for part in sliced([batch], "text", ENCODED_BYTES):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode(part.column("text"), last_id)):
                    waiting.append([doc_id, ids, 0])
                    held += len(ids)
            if held >= CHUNK:
                yield pack(last=False)
        if waiting:
            yield pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
