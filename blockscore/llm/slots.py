"""Gapless numbers inside groups of any size.

A group is cut into parts by a hash of its rows. Parts are numbered on their own
and start after the parts before them, so no task holds more than a part, however
large the group. The same rows always get the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 20_000


def number_within(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``, 0 to n - 1 in each ``group``.

    Rows that agree in all of ``order`` are told apart in no set way, so ``order``
    should name columns that do so. ``df`` is read three times: materialize it."""
    parts = F.lit(max(1, df.count() // PART_ROWS))
    marked = df.withColumn("_part", F.pmod(F.xxhash64(*order), parts))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (marked.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (marked.withColumn("_at", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(out, F.col("_start") + F.col("_at") - 1)
            .drop("_part", "_at", "_group", "_of", "_start"))
