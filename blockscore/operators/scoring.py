"""Scores: each factor compared with its own table-wide mean.

Crime, subway distance and air use the decay curve (lower is better); the
property value uses the sigmoid curve. The mean is taken over the factor's
own blocks before any join. It enters the plan as a scalar subquery, so
every row is scored where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.functions.curves import decay, round_half_up, sigmoid
from blockscore.functions.text import borough_of_block


def score(factor: DataFrame, value: str, curve: str, out: str = "score",
          k: float | None = None) -> DataFrame:
    """block and ``out`` = curve(value / mean(value)); NULL where the mean is 0."""
    mean = factor.select(F.avg(value)).scalar()
    if curve == "decay":
        expr = decay(F.col(value), mean, 2.0 if k is None else k)
    elif curve == "sigmoid":
        expr = sigmoid(F.col(value), mean, 1.0 if k is None else k)
    else:
        raise ValueError(f"unknown curve {curve!r}")
    return factor.select("block", expr.alias(out))


def score_blocks(crime: DataFrame, metro: DataFrame, air: DataFrame,
                 value: DataFrame) -> DataFrame:
    """The four scores of the blocks that have all four factors."""
    return (score(crime, "crime", "decay", "crime_score")
            .join(score(metro, "miles", "decay", "metro_score"), "block")
            .join(score(air, "air", "decay", "air_score"), "block")
            .join(score(value, "value", "sigmoid", "value_score"), "block"))


def block_factors(crime: DataFrame, metro: DataFrame, air: DataFrame,
                  value: DataFrame) -> DataFrame:
    """The four raw factors of the blocks that have all four."""
    return (crime.select("block", "crime")
            .join(metro.select("block", F.col("miles").alias("metro")), "block")
            .join(air.select("block", "air"), "block")
            .join(value.select("block", F.col("value").alias("property_value")), "block"))


def rounded_scores(tables: dict[str, DataFrame]) -> DataFrame:
    """(factor, block, score rounded half up to 4 decimals) over single-score tables."""
    parts = [t.select(F.lit(name).alias("factor"), "block",
                      round_half_up(F.col("score"), 4).alias("score"))
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("score").isNotNull())


def score_correlations(training: DataFrame) -> DataFrame:
    """Pearson r of the value score with each other score, per borough."""
    pairs = training.select(
        "borough", F.col("label").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("factor"),
                                     F.col("features")[i].alias("x"))
                            for i, n in enumerate(["crime", "metro", "air"])])).alias("f"))
    stats = pairs.groupBy("borough", F.col("f.factor").alias("factor")).agg(
        F.count(F.lit(1)).alias("n"), F.corr("f.x", "y").alias("r"),
        F.var_pop("f.x").alias("vx"), F.var_pop("y").alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("borough", "factor", "n", F.when(ok, F.col("r")).alias("r"))


def value_quantiles(value: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of block value per borough."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (value.withColumn("borough", borough_of_block("block"))
            .groupBy("borough")
            .agg(F.count(F.lit(1)).alias("blocks"), q.alias("q"))
            .select("borough", "blocks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
