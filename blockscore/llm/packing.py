"""Packing of documents into windows by non-negative least squares.

Only the histogram of piece lengths matters for the plan, so planning takes the
same time for any number of documents. All ways to fill a window exactly with up
to three pieces are enumerated, and non-negative least squares finds how often to
repeat each so that together they use up the histogram (Krell et al., "Efficient
Sequence Packing without Cross-contamination"). The counts are rounded down, and
what is left is packed greedily, longest piece first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.llm.bpe import library_encoding, loaded
from blockscore.llm.slots import number_within
from blockscore.session import materialize

STEPS = 400

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def fillings(window: int) -> np.ndarray:
    """All ascending triples of lengths that add up to ``window``; 0 is no piece."""
    a, b = np.triu_indices(window // 2 + 1)
    c = window - a - b
    fits = c >= b
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """How often to use each way: non-negative least squares against the histogram
    (pieces per length) by projected gradient steps with momentum."""
    size, total = len(histogram), max(histogram.sum(), 1)
    goal = histogram / total
    goal[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(ways[:, k], x, size) for k in range(3))
        out[0] = 0
        return out

    # The largest eigenvalue of the normal equations, by power iteration.
    x = np.ones(len(ways))
    for _ in range(20):
        y = used(x)
        x = y[ways].sum(axis=1)
        bound = np.linalg.norm(x)
        x /= bound
    x = ahead = np.zeros(len(ways))
    for step in range(1, STEPS + 1):
        new = np.maximum(0, ahead - (used(ahead) - goal)[ways].sum(axis=1) / (1.05 * bound))
        ahead = new + (step - 1) / (step + 2) * (new - x)
        x = new
    return x * total


def plan(histogram: dict[int, int], window: int) -> list[tuple[int, list[int]]]:
    """``(repeats, lengths)`` of the windows that use up every piece of the histogram."""
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] += count
    ways = fillings(window)
    counts = np.floor(repeat_counts(left.astype(float), ways)).astype(np.int64)
    windows = []
    for k in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
        lengths = [int(x) for x in ways[k] if x]
        repeats = min(int(counts[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if repeats:
            windows.append((repeats, lengths))
            for x in lengths:
                left[x] -= repeats
    while left.any():
        room, lengths = window, []
        while room and (fits := np.flatnonzero(left[:room + 1])).size:
            x = int(fits[-1])
            times = min(room // x, int(left[x]))
            lengths += [x] * times
            left[x] -= times
            room -= x * times
        repeats = 1 + min(int(left[x]) // lengths.count(x) for x in lengths)
        windows.append((repeats, lengths))
        for x in lengths:
            left[x] -= repeats - 1
    return windows


def _cut(vocabulary: str, end_id: int, window: int,
         batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    library = library_encoding(vocabulary)

    def encode(text: str) -> bytes:
        try:
            return library.encode_to_numpy(text, allowed_special="all").tobytes()
        except ValueError:  # white space too long for its pattern, or half a surrogate pair
            return loaded(vocabulary).encode(text)

    end = end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            for at in range(0, len(ids), 4 * window):
                piece = ids[at:at + 4 * window]
                rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
        columns = [*zip(*rows)] or [()] * 5
        yield pa.record_batch({name.split()[0]: pa.array(column, pa.int64())
                               for name, column in zip(PIECES.split(", "), columns)})


def pieces(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """The documents' token ids and ``end_id`` behind each, cut into pieces of at most
    ``window``. A null text is empty, so its one piece is the ``end_id``."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut, vocabulary, end_id, window), PIECES)


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. Sequences are numbered from 0 and hold at most
    ``window`` ids. Repeated rows are packed as often as they occur; without rows the
    result is empty."""
    cut = materialize(pieces(docs, vocabulary, window, end_id))
    histogram = dict(map(tuple, cut.groupBy("length").count().collect()))  # window rows at most
    # For each length, after how many pieces of it another kind of window begins.
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    seen: dict[int, int] = {}
    first = 0
    for repeats, lengths in plan(histogram, window):
        offset = 0
        for length in lengths:
            spans.setdefault(length, []).append((seen.get(length, 0), first, offset))
            seen[length] = seen.get(length, 0) + repeats
            offset += length
        first += repeats
    table = {length: np.array(rows, np.int64) for length, rows in spans.items()}

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for value, rows in number.groupby(length.to_numpy()).indices.items():
            starts, sequences, offsets = table[value].T
            n = number.to_numpy()[rows]
            k = np.searchsorted(starts, n, side="right") - 1
            out[rows, 0], out[rows, 1] = sequences[k] + n - starts[k], offsets[k]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = number_within(cut, "length", ["doc_id", "start", "ids_crc32"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*cut.columns, "_place.sequence_id", "_place.offset"))
