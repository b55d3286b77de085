"""Property value per square foot of each block.

Valuations join lots on the exact BBL text. Every matching pair counts: a lot
listed twice doubles its valuations, and all years count. A pair's area is
the valuation's land area, or the lot's area when that is below 1e-6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.functions.text import block_of_bbl, read_double

MIN_AREA = 1e-6


def valuation_numbers(cleaned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned valuations -> (bble, value, varea, *keep); rows that do not parse are dropped."""
    keep = keep or []
    return (cleaned.select("bble", read_double("cur_fv_l").alias("value"),
                           read_double("lnd_area").alias("varea"), *keep)
            .where(F.col("value").isNotNull() & F.col("varea").isNotNull()))


def lot_value_pairs(values: DataFrame, lots: DataFrame) -> DataFrame:
    """Every (valuation, lot) pair with equal BBL: bbl, block, value, area."""
    pairs = values.join(lots.select(F.col("bbl").alias("bble"), F.col("area").alias("lot_area")),
                        "bble")
    area = F.when(F.col("varea") < MIN_AREA, F.col("lot_area").cast("double")) \
        .otherwise(F.col("varea"))
    return pairs.select(F.col("bble").alias("bbl"), block_of_bbl("bble").alias("block"),
                        "value", area.alias("area"))


def _ratio(value_sum, area_sum):
    return F.when(area_sum < MIN_AREA, F.lit(0.0)).otherwise(value_sum / area_sum)


def value_sums(values: DataFrame, lots: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``sv`` and ``sa``: sum(value) and sum(area) over all pairs of each block (and ``by``
    columns). The sums of several batches of valuations add up.

    Both sides are summarised per BBL before they meet, so the join is one
    row to one row and a BBL listed or valued very many times adds no skew:
    over the pairs of one BBL, sum(value) = lots * sum(value) and
    sum(area) = lots * sum(large varea) + (valuations with small varea) * sum(lot area).
    """
    by = by or []
    v = values.groupBy("bble", *by).agg(
        F.sum("value").alias("sv"),
        F.sum(F.when(F.col("varea") >= MIN_AREA, F.col("varea")).otherwise(0.0)).alias("sa"),
        F.sum(F.when(F.col("varea") < MIN_AREA, 1).otherwise(0)).alias("n_small"))
    lot = lots.groupBy(F.col("bbl").alias("bble")).agg(
        F.count(F.lit(1)).alias("c"),
        F.coalesce(F.sum(F.col("area").cast("double")), F.lit(0.0)).alias("sl"))
    per_bbl = v.join(lot, "bble").select(
        block_of_bbl("bble").alias("block"), *by,
        (F.col("c") * F.col("sv")).alias("pv"),
        (F.col("c") * F.col("sa") + F.col("n_small") * F.col("sl")).alias("pa"))
    return per_bbl.groupBy("block", *by).agg(F.sum("pv").alias("sv"), F.sum("pa").alias("sa"))


def value_per_area(values: DataFrame, lots: DataFrame, by: list[str] | None = None) -> DataFrame:
    """sum(value) / sum(area) over all pairs of each block (and ``by`` columns)."""
    return value_ratio(value_sums(values, lots, by), by)


def value_ratio(sums: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``value`` from the sums of ``value_sums``."""
    return sums.select("block", *(by or []), _ratio(F.col("sv"), F.col("sa")).alias("value"))


def valuation_orphans(cleaned: DataFrame, raw_lots: DataFrame) -> DataFrame:
    """Cleaned valuation BBLs that match no lot, with their row counts."""
    return (cleaned.join(raw_lots.select(F.col("bbl").alias("bble")), "bble", "left_anti")
            .groupBy("bble").agg(F.count(F.lit(1)).alias("rows")))


def lots_without_valuation(raw_lots: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Distinct lot BBLs that no cleaned valuation names."""
    return (raw_lots.select("bbl").join(cleaned.select(F.col("bble").alias("bbl")), "bbl",
                                        "left_anti")
            .distinct().select("bbl", block_of_bbl("bbl").alias("block")))
