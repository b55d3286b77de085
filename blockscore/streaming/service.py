"""Streaming yearly PM2.5 per zip from the replies of the air quality service."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blockscore.operators import air as A
from blockscore.streaming.changelog import write_changes
from blockscore.streaming.state import start_with_state

# Receipt time of a reply without one: before all others.
_NEVER = -2 ** 63


def _year_with_replies(key: tuple, replies: Iterator[pd.DataFrame],
                       state: GroupState) -> Iterator[pd.DataFrame]:
    """The year's index after ``replies``; the state has the latest reply of each day."""
    latest = {day: (received, aqi) for day, received, aqi in zip(*state.get)} if state.exists else {}
    for batch in replies:
        for day, *reply in zip(batch["obs_date"], batch["received"], batch["aqi"]):
            latest[day] = max(latest.get(day, (_NEVER, -float("inf"))), tuple(reply))
    state.update((list(latest), *map(list, zip(*latest.values()))))
    valid = [aqi for _, aqi in latest.values() if aqi != A.MISSING]
    zip_code, year = (None if pd.isna(k) else int(k) for k in key)
    yield pd.DataFrame({"zip": pd.array([zip_code], "Int32"), "year": pd.array([year], "Int32"),
                        "aqi": [sum(valid) / len(valid) if valid else A.MISSING],
                        "days": [len(latest)]})


def stream_service_pm25(source: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out_dir/years`` (aqi and days per zip and year) current as replies arrive.

    The streaming state holds, per zip and year, the latest reply of each of its days, so
    a batch reads nothing that earlier ones wrote. Each batch writes the years it touched."""
    replies = A.pm25_from_responses(source).select(
        "zip", F.substring("obs_date", 1, 4).try_cast("int").alias("year"), "obs_date",
        F.coalesce(F.unix_micros("received_at"), F.lit(_NEVER)).alias("received"), "aqi")
    years = replies.groupBy("zip", "year").applyInPandasWithState(
        _year_with_replies, "zip int, year int, aqi double, days bigint",
        "days array<string>, received array<bigint>, aqi array<double>", "update",
        GroupStateTimeout.NoTimeout)

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, f"{out_dir}/years", batch_id)
    writer = (years.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return start_with_state(source.sparkSession, writer, per_core=1)
