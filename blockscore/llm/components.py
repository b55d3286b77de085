"""Connected components of a link table by alternating star contractions.

Every round points each node at the smallest node it knows of, first among all
its neighbours, then among the smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond"). Neighbour lists are never gathered: a
round is two grouped minima and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.session import materialize


def _largest_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _smallest_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(lowest, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for each node of ``links`` (columns ``a``, ``b``): the label
    is the smallest node reachable. Self-links and null ends are ignored; an empty
    table gives an empty one."""
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        # Equal count and hash sum of two successive edge tables: nothing moved.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_smallest_star(_largest_star(edges)))
    labels = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return labels.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("label"))
                              .distinct())
