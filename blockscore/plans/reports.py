"""Reports that put the block factors to use: history, value drivers, lot estimates, advice to
buyers, tests of the models, incidents on lots and the air readings still to be fetched.
Every job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from blockscore.functions.text import borough_of_block, read_double
from blockscore.operators import air as A
from blockscore.operators import comparables
from blockscore.operators import models as M
from blockscore.operators import outlines
from blockscore.operators import scoring as Sc
from blockscore.operators import skyline, validation
from blockscore.operators import value as V
from blockscore.plans import jobs
from blockscore.session import materialize
from blockscore.sources.tables import Tables

FIRST_DAY, LAST_DAY = "2010-01-01", "2017-12-31"
FACTORS = ["crime", "metro", "air"]
SCORES = ["crime_score", "metro_score", "air_score", "value_score"]
# Scores are compared as the map shows them, in ten-thousandths.
STEPS = 10_000


def block_history(spark, tables_dir):
    """Crime, air index and land value per block and year, each with its ratio to the year
    before (NULL without one)."""
    f = jobs.Factors(spark, tables_dir)
    crime = f.crime_by_block_year().select("block", "year", F.col("total").alias("crime"))
    air = A.air_by_block_year(jobs.aqi_by_zip_year(spark, tables_dir), f.blocks)
    # '2014/15' is the year 2014.
    first_year = F.when(F.col("year").rlike("^[0-9]{4}"), F.substring("year", 1, 4).cast("int"))
    values = (jobs._values(spark, tables_dir, keep=["year"]).withColumn("year", first_year)
              .where("year is not null"))
    value = V.value_per_area(values, Tables(spark, tables_dir).tax_lots, by=["year"])
    years = materialize(crime.join(air.select("block", "year", F.col("aqi").alias("air")),
                                   ["block", "year"], "full")
                        .join(value, ["block", "year"], "full"))
    series = ["crime", "air", "value"]
    before = years.select("block", (F.col("year") + 1).alias("year"),
                          *[F.col(c).alias(f"{c}_before") for c in series])
    return years.join(before, ["block", "year"], "left").select(
        "block", "year", *series,
        *[F.try_divide(F.col(c).cast("double"), F.col(f"{c}_before").cast("double"))
          .alias(f"{c}_ratio") for c in series])


def plan_air_requests(spark, tables_dir):
    """Zip and day of every air reading from 2010 to 2017 that no reply holds yet, and how
    often it was asked for."""
    replies = Tables(spark, tables_dir).air_responses
    asked = (A.pm25_from_responses(replies).select("zip", "obs_date", "aqi", "received_at")
             .groupBy("zip", "obs_date")
             .agg(F.count_distinct("received_at").alias("tries"),
                  F.max(F.coalesce(F.col("aqi") != A.MISSING, F.lit(False))).alias("answered")))
    days = F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    wanted = (jobs.block_zip_list(spark, tables_dir).select("zip", F.explode(days).alias("day"))
              .withColumn("obs_date", F.col("day").cast("string")))
    return (wanted.join(asked, ["zip", "obs_date"], "left")
            .where(~F.coalesce("answered", F.lit(False)))
            .select(F.format_string("%05d", "zip").alias("zip"),
                    F.concat("obs_date", F.lit("T00-0000")).alias("date"),
                    F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries")))


def estimate_lot_values(spark, tables_dir):
    """The land value of every lot as its block's surroundings suggest it, valued before or
    not, next to its latest valuation."""
    f = jobs.Factors(spark, tables_dir).compute_all()
    weights = M.fit(M.training_rows(jobs.score_blocks(spark, tables_dir, factors=f)))
    surroundings = (Sc.score(f.crime(), "crime", "decay", "crime_score")
                    .join(Sc.score(f.metro(), "miles", "decay", "metro_score"), "block")
                    .join(Sc.score(f.air(), "air", "decay", "air_score"), "block"))
    terms = [F.col("crime_score"), F.col("metro_score"), F.col("air_score"),
             borough_of_block("block")]
    p = sum((float(w) * x for w, x in zip(weights, terms)), F.lit(0.0))
    mean = f.value().agg(F.avg("value")).first()[0]
    # The inverse of the sigmoid curve that made the value score.
    per_sqft = F.when(F.abs("p") < 1, F.lit(mean) * F.log((1 + F.col("p")) / (1 - F.col("p"))))
    blocks = surroundings.withColumn("p", p).select("block", per_sqft.alias("per_sqft"))
    valued = (jobs.latest_valuations(spark, tables_dir).groupBy(F.col("bble").alias("bbl"))
              .agg(F.max(F.struct("year", "cur_fv_l")).alias("last"))
              .select("bbl", read_double("last.cur_fv_l").alias("valued")))
    return (jobs.distinct_lots(spark, tables_dir).select("bbl", "block", "area")
            .join(blocks, "block", "left").join(valued, "bbl", "left")
            .select("bbl", "block", "area", "per_sqft",
                    (F.col("per_sqft") * F.col("area")).alias("estimate"), "valued"))


def _drivers(n: int, cov: np.ndarray) -> list[tuple]:
    """Coefficient, standard error, t, effect and rank of each factor, from the
    covariances of the factors and, last, the label."""
    x, xy, yy = cov[:-1, :-1], cov[:-1, -1], cov[-1, -1]
    spread = np.sqrt(np.diag(x))
    nothing = [(None,) * 5] * len(x)
    if n < len(x) + 2 or yy <= 0 or not spread.all() \
            or np.linalg.matrix_rank(x / np.outer(spread, spread), tol=1e-10) < len(x):
        return nothing
    b = np.linalg.solve(x, xy)
    residual = max(yy - b @ xy, 0.0) * n / (n - len(x) - 1)
    error = np.sqrt(residual * np.diag(np.linalg.inv(x)) / n)
    effect = b * spread / np.sqrt(yy)
    order = sorted(range(len(x)), key=lambda k: (-abs(effect[k]), FACTORS[k]))
    return [(float(b[k]), float(error[k]), float(b[k] / error[k]) if error[k] else None,
             float(effect[k]), order.index(k) + 1) for k in range(len(x))]


def rank_value_drivers(spark, tables_dir):
    """Per borough, how much crime, subway access and air quality matter for land value by a
    least-squares fit, and how sure that is."""
    rows = jobs.model_training_rows(spark, tables_dir)
    cols = [F.col("features")[k] for k in range(len(FACTORS))] + [F.col("label")]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1)]
    stats = rows.groupBy("borough").agg(F.count(F.lit(1)).alias("n"), *[
        F.covar_pop(cols[i], cols[j]).alias(f"c{i}{j}") for i, j in pairs]).collect()
    out = []
    for r in stats:
        cov = np.zeros((len(cols), len(cols)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}{j}"]
        out += [(r.borough, factor, r.n, *found)
                for factor, found in zip(FACTORS, _drivers(r.n, cov))]
    return spark.createDataFrame(out, "borough int, factor string, n bigint, coefficient double, "
                                 "std_error double, t double, effect double, importance int")


def complaints_on_lots(spark, tables_dir):
    """The lots on which each complaint happened: a property's own incidents, as opposed to
    those nearby."""
    incidents = jobs.weight_incidents(spark, tables_dir)
    # Positions meet the outlines once, however many incidents share them.
    where = outlines.lots_at(incidents, jobs.distinct_lots(spark, tables_dir))
    return incidents.join(where, ["lon", "lat"]).select("cmplnt_num", "year", "weight", "bbl", "block")


def _whole_scores(training):
    """``block, borough`` and the four scores of each block in ten-thousandths."""
    steps = lambda x: F.floor(x * F.lit(float(STEPS)) + 0.5)
    features = [F.col("features")[k] for k in range(len(FACTORS))]
    return training.select("block", "borough", *(steps(x).alias(name) for x, name in
                                                 zip([*features, F.col("label")], SCORES)))


def recommend_blocks(spark, tables_dir):
    """The blocks that no other block of the borough beats on price and surroundings together,
    for home buyers."""
    *surroundings, price = SCORES
    rows = _whole_scores(jobs.model_training_rows(spark, tables_dir))
    best = skyline.skyline(rows.withColumn("cheap", -F.col(price)), "borough", [*surroundings, "cheap"])
    return best.select("block", "borough", *((F.col(c) / F.lit(float(STEPS))).alias(c) for c in SCORES))


def appraise_blocks(spark, tables_dir):
    """Each block's land value next to the mean of the ten blocks of its borough with the most
    similar surroundings."""
    f = jobs.Factors(spark, tables_dir).compute_all()
    rows = materialize(_whole_scores(M.training_rows(jobs.score_blocks(spark, tables_dir, factors=f)))
                       .join(f.value(), "block"))
    near = materialize(comparables.nearest_rows(rows, "block", "borough", SCORES[:3], k=10))
    other = rows.select(F.col("block").alias("other"), F.col("value").alias("other_value"))
    estimates = (near.select("block", F.explode("near").alias("other")).join(other, "other")
                 .groupBy("block").agg(F.avg("other_value").alias("estimate")))
    return (rows.join(near, "block").join(estimates, "block", "left")
            .select("block", "borough", F.col("near").alias("comparables"), "value", "estimate",
                    F.try_divide("value", "estimate").alias("ratio")))


def compare_value_models(spark, tables_dir):
    """How well each value model predicts blocks that it was not fitted on."""
    return validation.compare_models(materialize(jobs.model_training_rows(spark, tables_dir)))
