"""Tables kept as a log of per-batch changes.

Each micro-batch writes the rows it changed to ``<path>/batch_id=<id>``,
replacing that folder if the batch runs again. The current table is, per
key, the row of the highest batch id. Only changed keys are written per
batch, so the cost of a batch does not grow with the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    changes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key over all batches written to ``path``."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys)
            .agg(F.max(F.struct("batch_id", *values)).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in values]))


def read_sums(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The sums per key over all batches, for logs whose batches write what they add."""
    log = spark.read.parquet(path)
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns
                                    if c not in keys and c != "batch_id"])


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended to ``path`` (one folder per batch), without the batch id."""
    return spark.read.parquet(path).drop("batch_id")
