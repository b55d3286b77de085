"""Starting streams that keep state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state(spark: SparkSession, writer: DataStreamWriter, per_core: int) -> StreamingQuery:
    """Start a stream whose state has at most ``per_core`` partitions for each core.

    Every batch loads and saves each partition of the state, however few keys are in it, so the
    many partitions that suit a large shuffle would take most of a batch's time. A stream keeps
    the number of its first start."""
    before = spark.conf.get(PARTITIONS)
    most = max(1, per_core * spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS, str(min(int(before), most)))
    try:
        # The stream copies the session's settings when it starts.
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)
