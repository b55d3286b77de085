"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct five-word shingles. One permutation
scatters the shingles, a second one, shifted round by k places, gives coordinate
k of the signature as the smallest value it takes (Li and Li, "C-MinHash").
Four coordinates make a band; documents that agree in a band are candidates.

Inside a band's bucket no list of all pairs is made. Documents with equal sets
count once. The member with the largest share of shingles known from other
candidates is the bucket's pivot, and every member is held against it. What is
not connected to the pivot after that is held against the bucket's other members,
unless a bound on the common shingles rules the pair out. The bound is exact: a
shingle that only one candidate has cannot be in an intersection, and the rest is
compared by counts in 32 classes. Links are confirmed on the full sets.

The bands are as many as it takes to miss a pair at the threshold with a chance
of one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from blockscore.llm.components import components
from blockscore.llm.words import mix64, shingle_set
from blockscore.session import materialize

ROWS = 4
CLASSES = 32
MISS = 1e-6
_BLOCK = 4096
# A set is common if more than one row in so many has it.
COMMON = 1000


def band_count(percent: int) -> int:
    """Bands of ``ROWS`` coordinates for a threshold of ``percent``."""
    agree = (percent / 100) ** ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log(1 - agree))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: ``size`` coordinates from two permutations of 2**32 places."""
    placed = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(placed), _BLOCK):
        x = placed[at:at + _BLOCK] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal only (but for chance) for the same band and values."""
    rows = coordinates.reshape(-1, ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for k in range(ROWS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def _sketches(bands: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    for batch in batches:
        counts, nodes, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            nodes.append(xxh3_128_digest(shingles.tobytes()))
            keys.append(band_keys(signature(shingles, bands * ROWS)) if len(shingles) else none)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
            "n_shingles": pa.array(counts, pa.int64()), "node": pa.array(nodes, pa.binary()),
            "buckets": _lists(keys, pa.int64())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sets, classes = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            nodes.append(xxh3_128_digest(shingles.tobytes()))
            sets.append(shingles.view(np.int64))
            classes.append(np.bincount(shingles % np.uint64(CLASSES), minlength=CLASSES))
        yield pa.record_batch({"node": pa.array(nodes, pa.binary()),
                               "shingles": _lists(sets, pa.int64()),
                               "classes": _lists(classes, pa.int32())})


def _shared(sets: DataFrame) -> DataFrame:
    """``node, n, shared, most``: set size, and by class and in all the number of
    shingles that another candidate has too."""
    lone = (sets.select("node", F.explode("shingles").alias("s"))
            .groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
            .where("n = 1")
            .groupBy("node").agg(*[
                F.count(F.when(F.col("s").bitwiseAND(CLASSES - 1) == c, 1)).cast("int")
                .alias(f"lone{c}") for c in range(CLASSES)]))
    left = [F.col("classes")[c] - F.coalesce(F.col(f"lone{c}"), F.lit(0)) for c in range(CLASSES)]
    return (sets.join(lone, "node", "left")
            .select("node", F.size("shingles").alias("n"), F.array(*left).alias("shared"),
                    sum(left[1:], left[0]).alias("most")))


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether members ``x`` and ``y`` can reach the threshold by their shared counts."""
    need = percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))
    by_class = [F.least(F.col(f"{x}.shared")[c], F.col(f"{y}.shared")[c]) for c in range(CLASSES)]
    return (((100 + percent) * F.least(f"{x}.most", f"{y}.most") >= need)
            & ((100 + percent) * sum(by_class[1:], by_class[0]) >= need))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return materialize(
        pairs.join(one, "a").join(two, "b")
        .where((100 + percent) * common >= percent * (F.size("sa") + F.size("sb")))
        .select("a", "b"))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.node", f"{y}.node").alias("a"),
            F.greatest(f"{x}.node", f"{y}.node").alias("b")]


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect whatever the buckets' members connect among themselves.

    ``members``: ``bucket, node, n, shared, most``."""
    best = F.struct((F.col("most") / F.col("n")).alias("share"), "node", "n", "shared", "most")
    pivots = materialize(members.groupBy("bucket")
                         .agg(F.max(best).alias("p"), F.count(F.lit(1)).alias("members"))
                         .where("members > 1").select("bucket", "p.*"))
    first = (members.alias("m").join(pivots.alias("p"), "bucket")
             .where((F.col("m.node") != F.col("p.node")) & _possible("m", "p", percent))
             .select(*_pair("m", "p")).distinct())
    links = _confirmed(first, sets, percent)

    labels = materialize(components(links))
    group = F.coalesce("label", "node")
    heads = (pivots.join(labels, "node", "left").select("bucket", group.alias("head")))
    placed = (members.join(labels, "node", "left").withColumn("group", group).drop("label")
              .join(heads, "bucket"))
    apart = placed.where(F.col("group") != F.col("head"))
    rest = (apart.alias("x").join(placed.alias("y"), "bucket")
            .where((F.col("x.group") != F.col("y.group"))
                   & ((F.col("y.group") == F.col("y.head")) | (F.col("x.node") < F.col("y.node")))
                   & _possible("x", "y", percent))
            .select(*_pair("x", "y")).distinct())
    return links.unionByName(_confirmed(rest, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` % or more.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, text_hash, n_shingles, component_id, kept``. ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row that has it.
    Documents without words (null or blank text) are linked with nothing. A row
    without an id is kept only if nothing that has an id is connected to it.
    """
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = materialize(source.mapInArrow(
        partial(_sketches, band_count(percent)),
        "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, buckets array<bigint>"))
    # Equal sets are one node, which stands for its smallest id.
    chosen = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash"))
    nodes = materialize(rows.where("n_shingles > 0").groupBy("node")
                        .agg(chosen.alias("of"), F.first("buckets").alias("buckets"),
                             F.count(F.lit(1)).alias("copies"))
                        .select("node", "of.doc_id", "of.text_hash", "buckets", "copies"))
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(banded.join(crowded.select("bucket"), "bucket"))

    wanted = (nodes.join(members.select("node").distinct(), "node", "left_semi")
              .select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")))
    sets = materialize(
        source.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))
                    & (F.col("text_hash") == F.col("wanted_hash")), "left_semi")
        .select("text").mapInArrow(_sets, "node binary, shingles array<bigint>, classes array<int>")
        .dropDuplicates(["node"]))
    shared = _shared(sets).where(100 * F.col("most") >= percent * F.col("n"))
    links = _links(materialize(members.join(shared, "node")), sets, percent)

    linked = materialize(components(links).join(nodes.select("node", "doc_id"), "node"))
    lowest = linked.groupBy("label").agg(F.min("doc_id").alias("lowest"))
    component = (nodes.select("node", "doc_id", "copies")
                 .join(linked.join(lowest, "label").select("node", "lowest"), "node", "left")
                 .select("node", "copies", F.coalesce("lowest", "doc_id").alias("component_id")))
    return (_with_components(rows, component)
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.isnull("component_id"))
                    .alias("kept")))


def _with_components(rows: DataFrame, component: DataFrame) -> DataFrame:
    """``rows`` with the ``component_id`` of their set; rows without words have their own id.

    A set that more than one in ``COMMON`` rows share is looked up where the rows lie, so
    its copies are never gathered. There are fewer than ``COMMON`` such sets."""
    component = materialize(component)
    often = F.col("copies") * COMMON > rows.count()
    common = F.broadcast(component.where(often).drop("copies"))
    worded = rows.where("n_shingles > 0")
    return (rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
            .unionByName(worded.join(common, "node"))
            .unionByName(worded.join(common, "node", "left_anti")
                         .join(component.where(~often).drop("copies"), "node")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    The one with the smallest ``doc_id`` stays; rows repeated with the same id and
    text count as one document."""
    mark = next(n for n in (f"text_hash{k or ''}" for k in range(len(docs.columns) + 1))
                if n not in docs.columns)
    stay = (near_duplicates(docs, percent).where("kept")
            .select(F.col("doc_id").alias("_stay_id"), F.col("text_hash").alias("_stay_hash")))
    marked = docs.withColumn(mark, F.xxhash64("text"))
    return (marked.join(stay, marked["doc_id"].eqNullSafe(stay["_stay_id"])
                        & (marked[mark] == stay["_stay_hash"]), "left_semi")
            .dropDuplicates(["doc_id", mark]).drop(mark))
