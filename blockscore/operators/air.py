"""Air quality per zip, year and block.

Zip-year values use -1.0 to mark a zip-year whose readings are all missing
(a gap). Gaps are filled with the citywide mean of that year. A block takes
the mean over its zips; a zip without values, and zip 0, stand for the
citywide year mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0


def aqi_by_zip_year(readings: DataFrame, distinct: bool = True) -> DataFrame:
    """Mean index per (zip, year) over valid readings; -1.0 if all are missing.

    With ``distinct`` (the default) equal values within a zip-year count once.
    Readings with a NULL index are ignored."""
    rows = readings.where(F.col("aqi").isNotNull()).select("zip", "year", "aqi")
    if distinct:
        rows = rows.distinct()
    valid = F.when(F.col("aqi") != -1, F.col("aqi"))
    return (rows.groupBy("zip", "year")
            .agg(F.coalesce(F.avg(valid), F.lit(MISSING)).alias("aqi")))


def aqi_gaps(zip_year: DataFrame) -> DataFrame:
    return zip_year.where(F.col("aqi") == MISSING).select("zip", "year")


def aqi_year_means(zip_year: DataFrame, exclude_missing: bool = False) -> DataFrame:
    """Citywide mean per year over zip-year values.

    By default gaps count as -1 (the project's biased mean); with
    ``exclude_missing`` they are left out and an all-gap year has no mean."""
    rows = zip_year.where(F.col("aqi") != MISSING) if exclude_missing else zip_year
    return rows.groupBy("year").agg(F.avg("aqi").alias("aqi"))


def impute_aqi(zip_year: DataFrame, year_means: DataFrame) -> DataFrame:
    """Replace each gap by that year's mean (NULL if the year has none)."""
    means = year_means.select("year", F.col("aqi").alias("year_aqi"))
    return (zip_year.join(means, "year", "left")
            .select("zip", "year", F.when(F.col("aqi") == MISSING, F.col("year_aqi"))
                    .otherwise(F.col("aqi")).alias("aqi")))


def block_zip_rows(blocks: DataFrame) -> DataFrame:
    """(block, zip) for every zip of a block; a block without zips gets zip 0."""
    zips = F.when(F.size("zips") > 0, F.col("zips")).otherwise(F.array(F.lit(0)))
    return blocks.select("block", F.explode(zips).alias("zip"))


def air_by_block_year(zip_year: DataFrame, blocks: DataFrame,
                      exclude_missing: bool = False) -> DataFrame:
    """Yearly index per block: the mean over its zips of their imputed series.

    A zip with values contributes its imputed value for each of its years; a
    zip without values, and zip 0, contribute the year mean for every year.
    The year means are one row per year, so they travel as one small array
    (a scalar subquery) instead of a join against every block."""
    means = aqi_year_means(zip_year, exclude_missing)
    imputed = impute_aqi(zip_year, means).where(F.col("aqi").isNotNull())
    known = zip_year.select("zip").distinct()
    rows = block_zip_rows(blocks)
    from_known = (rows.where(F.col("zip") != 0).join(imputed, "zip")
                  .select("block", "year", "aqi"))
    unknown = rows.where(F.col("zip") == 0).unionByName(
        rows.where(F.col("zip") != 0).join(known, "zip", "left_anti"))
    mean_list = means.select(F.sort_array(F.collect_list(F.struct("year", "aqi")))).scalar()
    from_means = (unknown.select("block", F.explode(mean_list).alias("m"))
                  .select("block", "m.year", "m.aqi"))
    return (from_known.unionByName(from_means)
            .groupBy("block", "year").agg(F.avg("aqi").alias("aqi")))


def air_factor(by_block_year: DataFrame) -> DataFrame:
    return by_block_year.groupBy("block").agg(F.avg("aqi").alias("air"))


# --- stored replies of the air quality service ---------------------------------

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def pm25_from_responses(responses: DataFrame) -> DataFrame:
    """PM2.5 index of each stored reply: (zip, obs_date, received_at, aqi).

    aqi is the numeric AQI of the first item named exactly 'PM2.5', or -1.0
    when there is none (empty array, NULL body or text that is not JSON)."""
    # The parser stops behind the first value; inside brackets, what follows it shows.
    inside = [F.try_parse_json(F.concat(F.lit(a), "body", F.lit(b))).isNotNull()
              for a, b in (("[", "]"), ('{"b":', "}"))]
    items = F.when(inside[0] & inside[1],
                   F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>"))

    def is_pm25(x):
        kind = F.schema_of_variant(F.try_variant_get(x, "$.AQI", "variant"))
        return ((F.try_variant_get(x, "$.ParameterName", "string") == "PM2.5")
                & F.coalesce(kind.rlike(_NUMBER_TYPES), F.lit(False)))
    first = F.get(F.filter(items, is_pm25), 0)
    aqi = F.coalesce(F.try_variant_get(first, "$.AQI", "double"), F.lit(MISSING))
    return responses.select("zip", "obs_date", "received_at", aqi.alias("aqi"))


def latest_reply_per_day(pm25: DataFrame) -> DataFrame:
    """Keep, per (zip, obs_date), the value of the latest reply (larger value on ties)."""
    return (pm25.groupBy("zip", "obs_date")
            .agg(F.max(F.struct("received_at", "aqi")).alias("r"))
            .select("zip", "obs_date", F.col("r.aqi").alias("aqi")))


def service_aqi_by_zip_year(pm25: DataFrame) -> DataFrame:
    """Yearly index per zip from the latest reply of each day: aqi, days."""
    daily = latest_reply_per_day(pm25)
    return zip_year_from_days(daily)


def zip_year_from_days(daily: DataFrame) -> DataFrame:
    valid = F.when(F.col("aqi") != MISSING, F.col("aqi"))
    return (daily.withColumn("year", F.substring("obs_date", 1, 4).try_cast("int"))
            .groupBy("zip", "year")
            .agg(F.coalesce(F.avg(valid), F.lit(MISSING)).alias("aqi"),
                 F.count(F.lit(1)).alias("days")))


# --- community air survey -------------------------------------------------------

def pm25_by_zip(survey_values: DataFrame, area_zips: DataFrame) -> DataFrame:
    """Mean survey PM2.5 per zip over all survey rows of all areas listing it."""
    return (survey_values.join(area_zips.select("area_id", "zip"), "area_id")
            .groupBy("zip")
            .agg(F.avg("pm25").alias("pm25"), F.count_distinct("area_id").alias("areas")))


def pm25_by_block(zip_pm25: DataFrame, blocks: DataFrame) -> DataFrame:
    """Mean over a block's zips of their survey PM2.5 (zips without a value skipped)."""
    return (blocks.select("block", F.explode("zips").alias("zip"))
            .join(zip_pm25.select("zip", "pm25"), "zip")
            .groupBy("block").agg(F.avg("pm25").alias("pm25")))


def profile_air_survey(survey_values: DataFrame) -> DataFrame:
    """All area ids (ascending, repeats kept) and the PM2.5 range."""
    return survey_values.agg(
        F.sort_array(F.collect_list("area_id")).alias("area_ids"),
        F.min("pm25").alias("min_pm25"), F.max("pm25").alias("max_pm25"))
