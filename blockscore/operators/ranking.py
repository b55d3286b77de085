"""Gapless numbering and ranks without gathering a whole group in one task.

``number_rows`` sorts with a range-partitioned shuffle, numbers the rows of
each partition in place and adds the sizes of all earlier partitions (one
small row per partition). Ranks inside a group follow from the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscore.session import checkpoint_root


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage in the shared checkpoint folder, so that the numbering is
    computed once and survives the loss of an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column | str], out: str = "row_id") -> DataFrame:
    """Add ``out``: 1..n without gaps in ascending ``order`` (ties in any order)."""
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = _materialize(sorted_df)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over partitions is tiny.
    offsets = sizes.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.coalesce(F.col("_off"), F.lit(0)) + index + 1)
            .drop("_pid", "_mono", "_off"))


def rank_within(df: DataFrame, group: str, value: str, out: str = "rank",
                count_out: str = "blocks") -> DataFrame:
    """rank = 1 + rows of the same ``group`` with a strictly greater ``value``.

    ``group`` must have few distinct values (a borough digit); the per-group
    table is then a handful of rows. Ties share a rank."""
    numbered = number_rows(df, [F.col(group).asc(), F.col(value).desc()], "_pos")
    first = numbered.groupBy(group, value).agg(F.min("_pos").alias("_first"))
    starts = numbered.groupBy(group).agg(F.min("_pos").alias("_start"),
                                         F.count(F.lit(1)).alias(count_out))
    return (numbered.join(first, [group, value])
            .join(F.broadcast(starts), group)
            .withColumn(out, F.col("_first") - F.col("_start") + 1)
            .drop("_pos", "_first", "_start"))
