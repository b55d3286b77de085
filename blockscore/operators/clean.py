"""Cleaning raw rows: keep complete rows, parse positions, weight incidents.

Cleaners never trim: a value of only spaces counts as present. They copy
values unchanged; parsing happens in the steps that need numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.functions.text import all_present, present, read_double, read_int, strip, year_suffix

# The eight complaint fields the scoring needs downstream.
COMPLAINT_FIELDS = ["cmplnt_num", "rpt_dt", "ky_cd", "law_cat_cd", "boro_nm",
                    "addr_pct_cd", "latitude", "longitude"]
# The ten valuation fields kept by the valuation cleaner.
VALUATION_FIELDS = ["bble", "district", "year", "cur_fv_l", "cur_fv_t", "new_fv_l",
                    "new_fv_t", "zip_code", "lnd_area", "gr_sqft"]
# Offence categories and their weights: a violation weighs more than a misdemeanour.
CATEGORY_WEIGHTS = {"MISDEMEANOR": 1, "VIOLATION": 2, "FELONY": 3}

# A subway entrance point: 'POINT (' x ' ' y ')' with x, y of digits, '.' and '-'.
POINT_PATTERN = r"^POINT \(([0-9.\-]+) ([0-9.\-]+)\)$"


def select_complete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project ``columns`` and keep rows where each is non-NULL and non-empty."""
    return df.where(all_present(columns)).select(*columns)


def clean_complaints(complaints: DataFrame) -> DataFrame:
    return select_complete(complaints, COMPLAINT_FIELDS)


def clean_valuations(valuations: DataFrame) -> DataFrame:
    return select_complete(valuations, VALUATION_FIELDS)


def clean_entrances(entrances: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Entrances with a non-blank id and a well-formed point: (entrance_id, lon, lat, *keep)."""
    geom = F.trim(F.col("the_geom"))
    lon = read_double(F.regexp_extract(geom, POINT_PATTERN, 1))
    lat = read_double(F.regexp_extract(geom, POINT_PATTERN, 2))
    return (entrances
            .where(F.col("objectid").isNotNull() & (F.length(strip("objectid")) > 0)
                   & geom.rlike(POINT_PATTERN))
            .select(F.col("objectid").alias("entrance_id"), lon.alias("lon"), lat.alias("lat"),
                    *(keep or []))
            .where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))


def category_weight(c) -> F.Column:
    """1, 2 or 3 for the exact category names; NULL for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, weight in CATEGORY_WEIGHTS.items():
        expr = (F.when(c == name, F.lit(weight)) if expr is None
                else expr.when(c == name, F.lit(weight)))
    return expr


def _incident_columns() -> list[F.Column]:
    return [year_suffix("rpt_dt").alias("year"),
            category_weight("law_cat_cd").alias("weight"),
            read_double("latitude").alias("lat"),
            read_double("longitude").alias("lon")]


def weight_incidents(cleaned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned complaints -> (cmplnt_num, year, weight, lat, lon) plus ``keep`` columns.

    Rows whose year, category or position does not parse are dropped."""
    keep = keep or []
    # Exploding one element reads each text once. As expressions, the numbers would be read again
    # wherever a filter or a later step uses them.
    incident = F.explode(F.array(F.struct(*_incident_columns()))).alias("incident")
    return (cleaned.select("cmplnt_num", incident, *keep)
            .select("cmplnt_num", "incident.*", *keep)
            .where(F.col("year").isNotNull() & F.col("weight").isNotNull()
                   & F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def incidents_from_raw(complaints: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw complaint rows -> weighted incidents (clean, then weight)."""
    keep = keep or []
    return weight_incidents(
        complaints.where(all_present(COMPLAINT_FIELDS)).select(*COMPLAINT_FIELDS, *keep), keep)


def failure_reason() -> F.Column:
    """The first reason a raw complaint row cannot become a weighted incident."""
    year, weight, lat, lon = _incident_columns()
    return (F.when(~all_present(COMPLAINT_FIELDS), F.lit("missing_field"))
            .when(year.isNull(), F.lit("bad_year"))
            .when(weight.isNull(), F.lit("bad_category"))
            .when(lat.isNull() | lon.isNull(), F.lit("bad_position")))


def quarantine_complaints(complaints: DataFrame) -> DataFrame:
    """Every raw complaint row that weight_incidents drops, with its first failure."""
    return (complaints.withColumn("reason", failure_reason())
            .where(F.col("reason").isNotNull())
            .select("cmplnt_num", "rpt_dt", "law_cat_cd", "latitude", "longitude",
                    "received_at", "reason"))


def filter_air_survey(survey: DataFrame, indicator: int = 662, level: str = "UHF42") -> DataFrame:
    """PM2.5 survey values at one geography level: (area_id, area_name, pm25)."""
    return (survey
            .where((read_int(strip("indicator_id")) == indicator)
                   & (strip("geo_type_name") == level))
            .select(read_int("geo_entity_id").alias("area_id"),
                    F.col("geo_entity_name").alias("area_name"),
                    read_double("data_valuemessage").alias("pm25"))
            .where(F.col("area_id").isNotNull() & F.col("pm25").isNotNull()))


def area_zip_pairs(area_zips: DataFrame) -> DataFrame:
    """Expand '(z1, z2, ...)' crosswalk rows into distinct (area_id, area_name, zip)."""
    zips = F.regexp_extract_all(F.col("zips"), F.lit(r"([0-9]+)"), 1)
    return (area_zips
            .select("area_id", "area_name", F.explode(zips).alias("zip_text"))
            .select("area_id", "area_name", F.col("zip_text").try_cast("int").alias("zip"))
            .where(F.col("zip").isNotNull())
            .dropDuplicates(["area_id", "zip"]))


def late_complaints(complaints: DataFrame, days: int = 30) -> DataFrame:
    """Complaints received more than ``days`` days after the day they occurred."""
    occurred = F.try_to_date(F.col("cmplnt_fr_dt"), "MM/dd/yyyy")
    return (complaints.select("cmplnt_num", occurred.alias("occurred"), "received_at")
            .withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("occurred")))
            .where(F.col("days_late") > days))
