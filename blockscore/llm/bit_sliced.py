"""Exact top-k inner products on a bit-sliced index.

The index holds vectors of integers in blocks. In a block, each dimension is a stack
of bitmaps, one per binary digit, with one bit per row. A query's scores come from
adding these slices up with bitmap arithmetic, the same few operations for 64 rows at
a time. Only the leading digits are added; what the others can contribute is bounded.
The k highest rows are found from the most significant slice of the sum downward, and
the rows within the bound of the last one are resolved with exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscore.session import materialize

BLOCK_ROWS = 8192
BLOCK_QUERIES = 128
DIGITS = 6

INDEX = "ids binary, vectors binary, dims int, low binary, digits binary, slices binary"


def _matrix(lists) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(lists), max(map(len, lists), default=0)), np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def slice_block(vectors: np.ndarray, digits: int = DIGITS) -> tuple[np.ndarray, ...]:
    """``low`` and ``dropped`` per dimension and ``slices`` (dimension, digit, 64-row word):
    the leading ``digits`` binary digits of each value above the dimension's lowest."""
    low = vectors.min(axis=0)
    above = (vectors - low).T
    lengths = np.array([int(x).bit_length() for x in above.max(axis=1)], np.int64)
    dropped = np.maximum(lengths - digits, 0)
    leading = above >> dropped[:, None]
    bits = (leading[:, None] >> np.arange(digits)[:, None]) & 1
    padded = np.zeros((*bits.shape[:2], -(-len(vectors) // 64) * 64), np.uint8)
    padded[..., :len(vectors)] = bits
    return low, dropped, np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _added(queries: np.ndarray, dropped: np.ndarray, slices: np.ndarray) -> list[np.ndarray]:
    """Slices (query, word) of each row's weighted sum of leading digits.

    Digits count as they are for positive weights and inverted for negative ones, so
    that all addends are positive; this shifts a query's sums by a constant."""
    columns: list[list[np.ndarray]] = [[] for _ in range(128)]
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    for d in range(queries.shape[1]):
        weight = np.abs(queries[:, d])
        invert = np.where(queries[:, d] < 0, every, np.uint64(0))[:, None]
        for digit in range(slices.shape[1]):
            rows = slices[d, digit] ^ invert
            for j in range(int(weight.max(initial=0)).bit_length()):
                bits = rows & np.where(weight >> j & 1, every, np.uint64(0))[:, None]
                at = j + digit + int(dropped[d])
                while len(columns[at]) == 2:  # a full adder: three bitmaps become two
                    a, b = columns[at]
                    half = a ^ b
                    columns[at] = [half ^ bits]
                    bits = (a & b) | (half & bits)
                    at += 1
                columns[at].append(bits)
    out, carry = [], None
    for column in columns:
        column = column + ([carry] if carry is not None else [])
        if not column and not any(columns[len(out):]):
            break
        a, b, c = [*column, *[np.uint64(0)] * (3 - len(column))]
        out.append(np.broadcast_to(a ^ b ^ c, (len(queries), slices.shape[2])))
        carry = (a & b) | ((a ^ b) & c) if len(column) > 1 else None
    return out


def _at_least(total: list[np.ndarray], least: list[int], among: np.ndarray) -> np.ndarray:
    """Bitmap of the rows of ``among`` whose sum is at least ``least`` of the query."""
    more, equal = np.zeros_like(among), among.copy()
    for w in range(len(total) - 1, -1, -1):
        bit = np.array([(x >> w) & 1 for x in least], bool)[:, None]
        more |= np.where(bit, np.uint64(0), equal & total[w])
        equal &= np.where(bit, total[w], ~total[w])
    return more | equal


def search_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, dropped: np.ndarray, slices: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """``(query_id, id, score)`` of each query's k best rows of the block, not its own."""
    largest = np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    if largest.max(initial=0) >= 2.0 ** 62:
        raise OverflowError("inner products of these vectors don't fit in 64 bits")
    others = np.zeros((len(queries), slices.shape[2] * 64), np.uint8)
    others[:, :len(ids)] = ids != query_ids[:, None]
    among = np.packbits(others, axis=-1, bitorder="little").view(np.uint64)
    total = _added(queries, dropped, slices)
    above, equal = np.zeros_like(among), among.copy()
    kth = [0] * len(queries)
    for w in range(len(total) - 1, -1, -1):
        found = above | (equal & total[w])
        enough = np.bitwise_count(found).sum(axis=1) >= k
        kth = [x | int(e) << w for x, e in zip(kth, enough)]
        above = np.where(enough[:, None], above, found)
        equal &= np.where(enough[:, None], total[w], ~total[w])
    slack = np.abs(queries) @ ((1 << dropped) - 1)
    near = _at_least(total, [max(0, x - int(s)) for x, s in zip(kth, slack)], among)
    chosen = np.unpackbits(near.view(np.uint8), axis=-1, bitorder="little")
    for query, query_id, row in zip(queries, query_ids, chosen):
        at = np.flatnonzero(row)
        scores = vectors[at] @ query
        best = np.lexsort((ids[at], -scores))[:k]
        yield from zip([int(query_id)] * len(best), ids[at][best].tolist(), scores[best].tolist())


def build_index(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index blocks of ``rows`` (``id``, ``values``: array of long)."""
    blocks = F.lit(max(1, -(-rows.count() // block_rows)))

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                vectors = _matrix([m["values"] for m in members])
                low, dropped, slices = slice_block(vectors)
                ids = np.array([m["id"] for m in members], np.int64)
                yield pd.DataFrame([(ids.tobytes(), vectors.tobytes(), vectors.shape[1],
                                     low.tobytes(), dropped.tobytes(), slices.tobytes())],
                                   columns=[f.split()[0] for f in INDEX.split(", ")])

    return (rows.groupBy(F.pmod(F.xxhash64("id"), blocks).alias("block"))
            .agg(F.collect_list(F.struct("id", "values")).alias("members"))
            .select("members").mapInPandas(sliced, INDEX))


def _searched(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ints = partial(np.frombuffer, dtype=np.int64)
    for batch in batches:
        for b in batch.itertuples(index=False):
            ids, dropped = ints(b.ids), ints(b.digits)
            queries = _matrix([q["values"] for q in b.queries])
            dims = max(b.dims, queries.shape[1])
            widen = lambda m, width: np.pad(m, ((0, 0), (0, dims - width)))
            slices = np.frombuffer(b.slices, np.uint64).reshape(b.dims, DIGITS, -(-len(ids) // 64))
            yield pd.DataFrame(
                search_block(widen(queries, queries.shape[1])[:, :b.dims],
                             np.array([q["id"] for q in b.queries], np.int64), ids,
                             ints(b.vectors).reshape(len(ids), b.dims), dropped, slices, k),
                columns=["query_id", "id", "score"])


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` rows of another id with the
    highest inner product, ties to the smaller id.

    Both tables have ``id`` and ``values`` (array of long); rows with a null in either
    take no part, and shorter vectors count as ending in zeros. A repeated query is asked
    once, with its smallest vector; repeated rows each count. Scores beyond 64 bits raise an
    error. An exact search has to hold every query against every row: queries meet the index
    block by block, and a block passes on k rows per query at most."""
    whole = lambda df: df.where(F.col("id").isNotNull() & F.col("values").isNotNull()
                                & ~F.exists("values", F.isnull)).select("id", "values")
    index = materialize(build_index(whole(rows)))
    asked = whole(queries).groupBy("id").agg(F.min("values").alias("values"))
    packs = F.lit(max(1, -(-asked.count() // BLOCK_QUERIES)))
    packed = (asked.groupBy(F.pmod(F.xxhash64("id"), packs).alias("pack"))
              .agg(F.collect_list(F.struct("id", "values")).alias("queries")).select("queries"))
    found = index.crossJoin(packed).mapInPandas(
        partial(_searched, k), "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
