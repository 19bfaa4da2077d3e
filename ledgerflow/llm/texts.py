"""Arrow helpers shared by the operators that read whole texts inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
#: Odd factor of the rolling hash, and a random number for each byte.
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts or lists hold at most ``limit`` bytes or items, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        ends = np.cumsum(list_lengths(values) if pa.types.is_list(values.type) else byte_lengths(values))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Number of items of each list; null counts as empty."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the n + 1 offsets of the texts in it."""
    lengths = byte_lengths(texts)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width, len(texts) + 1, texts.offset * np.dtype(width).itemsize)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[int(bounds[0]):int(bounds[-1])] if buffer else np.zeros(0, np.uint8)
    return data, offsets


def kept_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in each Python worker.

    A worker runs many tasks, and each receives new copies of this package's
    functions and globals.  What is costly to make is therefore kept beside
    the loaded modules.
    """
    kept = sys.modules.setdefault("ledgerflow_kept_in_worker", SimpleNamespace(made={})).made
    if key not in kept:
        kept[key] = make()
    return kept[key]


def _powers(base: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` of ``base`` modulo 2**64."""
    out = np.ones(count + 1, np.uint64)
    done = 1
    while done <= count:
        more = min(done, count + 1 - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the byte spans of ``data``, equal for equal bytes wherever they stand.

    ``fold`` maps bytes that shall count as the same onto one of them.
    """
    table = _BYTES if fold is None else _BYTES[fold]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mixed((sums[ends] - sums[starts]) * back[starts])


#: The bytes that end words: space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of the texts in ``data``; no word crosses from one text to the next."""
    filled = ~BLANK[data]
    new = np.concatenate([[True], ~filled[:-1]]) if len(data) else np.zeros(0, bool)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    new[inner] = True
    starts = np.flatnonzero(filled & new)
    last = np.concatenate([~filled[1:], [True]]) if len(data) else np.zeros(0, bool)
    last[inner - 1] = True
    return starts, np.flatnonzero(filled & last) + 1


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of columns given as in ``CREATE TABLE``; needs a running session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(rows: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str,
              column: str = "text") -> DataFrame:
    """Apply a function of Arrow batches to ``rows``, a few megabytes of text at a time.

    ``make`` runs once in each task and returns that function, which gives the
    output columns as a dictionary.
    """
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in sliced(batches, column):
            found = apply(batch)
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type)
                 for f, x in ((f, found[f.name]) for f in target)], schema=target)

    return rows.mapInArrow(run, schema)
