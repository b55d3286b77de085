"""The k nearest rows of every row of its group, in space of a few whole-number coordinates.

Rows at one place are one point, of which only the first k + 1 keys can ever be chosen. Cells
of side 1, 2, 4 and so on make a pyramid. Each point starts in the smallest cell around it
that holds more than k rows. The distances in there bound how far the nearest rows can be, and
a second join reads only the cells that this ball touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscore.session import materialize


def _at_level(x: Column, level: Column) -> Column:
    """The cell of side 2**level that holds ``x``."""
    return F.floor(x / F.pow(F.lit(2.0), level))


def nearest_rows(rows: DataFrame, key: str, group: str, place: Sequence[str], k: int,
                 levels: int = 16) -> DataFrame:
    """``key, near``: the keys of the ``k`` other rows of the same ``group`` at the least
    distance (Euclidean over ``place``), nearest first and ties by key; all others if there
    are fewer.

    ``key`` is unique; ``place`` are whole numbers of any sign, and the top cells have a side
    of 2**levels, which has to span them all."""
    place = [*place]
    spot = [group, *place]
    order = Window.partitionBy(*spot).orderBy(key)
    first = (rows.select(*spot, key).withColumn("_n", F.row_number().over(order))
             .where(F.col("_n") <= k + 1))
    points = materialize(first.groupBy(*spot).agg(F.array_sort(F.collect_list(key)).alias("_keys")))

    cells = [f"_c{j}" for j in range(len(place))]
    half = F.lit(2 ** (levels - 1))  # no cell of the top level ends at zero

    def with_cells(table: DataFrame, level: Column) -> DataFrame:
        table = table.withColumn("_level", level)
        return table.select("*", *(_at_level(F.col(c) + half, F.col("_level")).alias(name)
                                   for c, name in zip(place, cells)))

    every = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    pyramid = with_cells(points, every)
    full = (pyramid.groupBy(group, "_level", *cells).agg(F.sum(F.size("_keys")).alias("_held"))
            .where((F.col("_held") > k) | (F.col("_level") == levels)))
    start = (pyramid.join(full, [group, "_level", *cells])
             .groupBy(*spot).agg(F.min("_level").alias("_from")))
    start = materialize(with_cells(start, F.col("_from")))
    used = [r[0] for r in start.select("_from").distinct().collect()]  # ``levels`` + 1 at most
    targets = with_cells(points, F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    targets = targets.select(group, "_level", *cells, "_keys",
                             *(F.col(c).alias(f"_t{j}") for j, c in enumerate(place)))
    distance = sum(((F.col(c) - F.col(f"_t{j}")).cast("bigint") * (F.col(c) - F.col(f"_t{j}"))
                    for j, c in enumerate(place)), F.lit(0))

    def closest(pairs: DataFrame) -> DataFrame:
        one = pairs.select(*spot, "_d", F.explode("_keys").alias("_key"))
        best = Window.partitionBy(*spot).orderBy("_d", "_key")
        return one.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)

    inside = closest(start.join(targets, [group, "_level", *cells]).withColumn("_d", distance))
    bound = inside.groupBy(*spot).agg(F.max("_d").alias("_bound"), F.count(F.lit(1)).alias("_found"))
    # With k rows or fewer around, the top cell holds the whole group.
    reach = F.when(F.col("_found") > k, F.ceil(F.sqrt("_bound"))).otherwise(0)
    ball = start.join(bound.withColumn("_reach", reach), spot)
    for c, name in zip(place, cells):
        low, high = (_at_level(F.col(c) + half + sign * F.col("_reach"), F.col("_level"))
                     for sign in (-1, 1))
        ball = ball.withColumn(name, F.explode(F.sequence(low, high)))
    pairs = (ball.join(targets, [group, "_level", *cells]).withColumn("_d", distance)
             .where((F.col("_d") <= F.col("_bound")) | (F.col("_found") <= k)))
    near = closest(pairs).groupBy(*spot).agg(F.array_sort(F.collect_list(
        F.struct("_d", "_key"))).alias("_near"))
    others = F.filter("_near._key", lambda other: other != F.col(key))
    return (rows.select(*spot, key).join(near, spot)
            .select(key, F.slice(others, 1, k).alias("near")))
