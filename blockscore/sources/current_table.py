"""A current table kept as numbered versions in a folder.

Version ``v=N`` holds ``current`` (per key the row with the greatest
``received_at`` and the number of distinct receipt times seen) and ``seen``
(the distinct (key, received_at) pairs). Merging a batch reads the newest
complete version, folds the batch in and writes the next version. A version
is complete once both folders carry Spark's ``_SUCCESS`` marker, so a merge
interrupted half way leaves the previous version current. Replaying a batch
yields an equal table, and no key keeps a list of its receipts in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete version under ``path``, or None."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        base = status.getPath().toString()
        done = all(fs.exists(jvm_path(spark, f"{base}/{part}/_SUCCESS"))
                   for part in ("current", "seen"))
        if done:
            n = int(name[2:])
            best = n if best is None or n > best else best
    return best


def jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    v = latest_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/v={v:06d}/current")


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                cols: list[str], order: str = "received_at") -> DataFrame:
    """Upsert raw ``batch`` rows into the current table at ``path``; returns the new
    version: keys, cols, ``order`` and ``versions``."""
    old = latest_version(spark, path)
    rows = batch.select(*keys, *cols, order)
    seen = batch.select(*keys, order)
    if old is not None:
        prev = f"{path}/v={old:06d}"
        rows = spark.read.parquet(f"{prev}/current").select(*keys, *cols, order).unionByName(rows)
        seen = spark.read.parquet(f"{prev}/seen").unionByName(seen)
    new = f"{path}/v={(old or 0) + 1:06d}"
    seen.distinct().write.mode("overwrite").parquet(f"{new}/seen")
    latest = (rows.groupBy(*keys).agg(F.max(F.struct(order, *cols)).alias("r"))
              .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols],
                      F.col(f"r.{order}").alias(order)))
    versions = (spark.read.parquet(f"{new}/seen").groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("versions")))
    # Keys may be NULL (one value for grouping), so they are matched null-safely.
    on = reduce(lambda a, b: a & b, [latest[k].eqNullSafe(versions[k]) for k in keys])
    current = latest.join(versions, on).select(*[latest[k] for k in keys], *cols, order,
                                               "versions")
    current.write.mode("overwrite").parquet(f"{new}/current")
    return spark.read.parquet(f"{new}/current")
