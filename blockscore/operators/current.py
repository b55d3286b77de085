"""Current tables: the latest received version of each key.

Each row carries ``received_at``. The current table keeps, per key, the row
with the greatest ``received_at`` (rows equal in key and ``received_at`` are
copies) and the number of distinct ``received_at`` values seen. Both are
partial aggregates, so a key received very many times is reduced before the
shuffle. ``sources.current_table`` keeps such a table up to date batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], cols: list[str],
                   order: str = "received_at") -> DataFrame:
    """keys, cols, ``order`` and ``versions`` (distinct ``order`` values) per key."""
    return (rows.groupBy(*keys)
            .agg(F.max(F.struct(order, *cols)).alias("r"),
                 F.count_distinct(order).alias("versions"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols],
                    F.col(f"r.{order}").alias(order), "versions"))
