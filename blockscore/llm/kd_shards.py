"""Shards of near equal bytes from a k-d tree over document metadata.

A node is split at the weighted median of the dimension in which it is widest, until
its leaves have the target size. Medians are found for all nodes of a level at once:
each pass adds up bytes in a bounded number of intervals per node and looks closer at
the one that holds the median. Equal values are ordered by text and id, so a value
that many documents share can be split as well. Copies of a text all take the metadata
of one of them, which keeps them side by side in every dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.llm.slots import number_within
from blockscore.session import materialize

INTERVALS = 1024
KEY_BITS = 56
VALUE_BITS = 16
PARTS = 16


@dataclass
class Node:
    """``leaves`` shards from number ``first`` on; inner nodes send keys up to ``split`` of
    dimension ``dim`` to the left."""

    first: int
    leaves: int
    bytes: int = 0
    dim: int = 0
    split: int = 0
    children: list[Node] = field(default_factory=list)


def shard_of(node: Node) -> Column:
    """The shard in which a row's keys end up."""
    if not node.children:
        return F.lit(node.first)
    left, right = map(shard_of, node.children)
    return F.when(F.col("keys")[node.dim] <= node.split, left).otherwise(right)


def _search(rows: DataFrame, nodes: list[Node]) -> None:
    """Set ``split`` of each node so that the left part has its share of the bytes."""
    span = {n.first: (0, 1 << KEY_BITS) for n in nodes}
    goal = {n.first: n.bytes * (n.leaves // 2) / n.leaves for n in nodes}
    open_nodes = {n.first: n for n in nodes}
    while open_nodes:
        key = interval = F.lit(None).cast("bigint")
        for k, n in open_nodes.items():
            low, width = span[k]
            own = F.col("keys")[n.dim]
            inside = (F.col("node") == k) & (own >= low) & (own < low + width)
            key = F.when(inside, F.lit(k)).otherwise(key)
            interval = F.when(inside, F.floor((own - low) / max(1, width // INTERVALS))) \
                .otherwise(interval)
        sums: dict[int, dict[int, int]] = {k: {} for k in open_nodes}
        for k, at, size in (rows.select(key.alias("k"), interval.cast("int").alias("i"), "size")
                            .where("k is not null").groupBy("k", "i").agg(F.sum("size")).collect()):
            sums[k][at] = size
        for k, n in [*open_nodes.items()]:
            low, width = span[k]
            step = max(1, width // INTERVALS)
            for at in sorted(sums[k]):
                if sums[k][at] >= goal[k]:
                    break
                goal[k] -= sums[k][at]
            span[k] = (low + at * step, step)
            # Within one key, or a thousandth of a leaf: take the nearer end.
            if step == 1 or sums[k][at] * 1000 * n.leaves <= n.bytes:
                nearer = 2 * goal[k] >= sums[k][at]
                n.split = low + (at + nearer) * step - 1
                del open_nodes[k]


def build_tree(rows: DataFrame, dims: int, leaves: int) -> Node:
    """``rows``: ``size`` and ``keys``, one key below 2**56 per dimension."""
    root = Node(0, leaves)
    level = [root]
    while level := [n for n in level if n.leaves > 1]:
        here = rows.withColumn("node", shard_of(root))
        value = lambda d: F.shiftright(F.col("keys")[d], KEY_BITS - VALUE_BITS).cast("double")
        found = {r[0]: r for r in here.groupBy("node").agg(
            F.sum("size"), *(F.stddev_pop(value(d)) for d in range(dims))).collect()}
        for n in level:
            _, n.bytes, *widths = found.get(n.first) or (0, 0, *[0.0] * dims)
            n.dim = widths.index(max(widths))
        _search(here, [n for n in level if n.bytes])
        for n in level:
            half = n.leaves // 2
            n.children = [Node(n.first, half), Node(n.first + half, n.leaves - half)]
        level = [c for n in level for c in n.children]
    return root


def kd_shards(docs: DataFrame, dimensions: list[Column], shards: int | None = None,
              target_bytes: int = 1 << 30) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``dimensions``: expressions from 0 to 1. ``size`` is the text in UTF-8 and 8 bytes.
    There are ``shards`` shards, or as many as it takes to stay near ``target_bytes``.
    ``slot`` counts from 0 in each shard. A null text counts as empty and a null
    dimension as 0; repeated rows are placed each on its own."""
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    top = 1 << VALUE_BITS
    tie_bits = KEY_BITS - VALUE_BITS
    values = [F.floor(F.greatest(F.lit(0.0), F.least(F.coalesce(d, F.lit(0.0)), F.lit(1.0)))
                      * (top - 1)) for d in dimensions]
    read = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        crc.alias("text_crc32"), F.xxhash64(text).alias("_text"), F.array(*values).alias("_values")))
    # Only texts whose copies differ in metadata need to be looked up. Parts keep the
    # copies of a common text out of one task.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    shared = (read.groupBy("_text").agg(F.min("_values").alias("_least"), F.max("_values").alias("_most"))
              .where("_least != _most")
              .select("_text", "_least", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint"))).alias("_part")))
    tie = F.col("text_crc32") % (1 << 20) * (1 << 20) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    rows = materialize(read.withColumn("_part", part).join(shared, ["_text", "_part"], "left").select(
        "doc_id", "size", "text_crc32",
        F.transform(F.coalesce("_least", "_values"), lambda v: v * (1 << tie_bits) + tie).alias("keys")))
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    tree = build_tree(rows, len(dimensions), shards)
    placed = rows.select("doc_id", "size", "text_crc32", shard_of(tree).alias("shard"))
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")


def spread(column: str) -> Column:
    """A place from 0 to 1 for each value of a column of names."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 20)) / float(1 << 20)
