"""Declared schemas of the raw civic inputs and a reader for them.

Every input is read with an explicit schema, so nothing is inferred and a
text field stays text exactly as exported. Only the columns a job selects
are read from the Parquet files (column pruning reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

COMPLAINT_TEXT_COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm",
    "rpt_dt", "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd",
    "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc",
    "prem_typ_desc", "parks_nm", "hadevelopt", "x_coord_cd", "y_coord_cd",
    "latitude", "longitude", "lat_lon",
]

VALUATION_TEXT_COLUMNS = [
    "bble", "boro", "tax_block", "tax_lot", "easement", "owner", "district", "year",
    "cur_fv_l", "cur_fv_t", "new_fv_l", "new_fv_t", "bldg_class", "tax_class",
    "zip_code", "lnd_area", "gr_sqft",
]


def _text(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "complaints": T.StructType(
        _text(COMPLAINT_TEXT_COLUMNS) + [T.StructField("received_at", T.TimestampType())]),
    "tax_lots": T.StructType([
        T.StructField("bbl", _S), T.StructField("boro", _S),
        T.StructField("area", T.LongType()), T.StructField("zip", T.IntegerType()),
        T.StructField("ring", _S)]),
    "valuations": T.StructType(
        _text(VALUATION_TEXT_COLUMNS) + [T.StructField("received_at", T.TimestampType())]),
    "subway_entrances": T.StructType(_text(["objectid", "url", "name", "the_geom", "line"])),
    "aqi_readings": T.StructType([
        T.StructField("zip", T.IntegerType()), T.StructField("year", T.IntegerType()),
        T.StructField("reading_no", T.IntegerType()), T.StructField("aqi", T.IntegerType())]),
    "air_responses": T.StructType([
        T.StructField("zip", T.IntegerType()), T.StructField("obs_date", _S),
        T.StructField("body", _S), T.StructField("received_at", T.TimestampType())]),
    "air_survey": T.StructType(_text([
        "unique_id", "indicator_id", "name", "measure", "geo_type_name", "geo_entity_id",
        "geo_entity_name", "year_description", "data_valuemessage"])),
    "area_zips": T.StructType([
        T.StructField("area_id", T.IntegerType()), T.StructField("area_name", _S),
        T.StructField("zips", _S)]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw inputs of one folder: ``Tables(spark, d).complaints``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
