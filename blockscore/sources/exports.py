"""The raw inputs as the text exports in which they are published.

Complaints, valuations and subway entrances are quoted CSV with a header line. Tax lots
are lines of BBL, borough, area, zip and outline with single spaces between, and air
readings are CSV lines of zip, year, reading number and index, both without a header.
Each export is a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.sources.tables import SCHEMAS, table_path
from blockscore.sources.text import read_header_csv, write_table

WITH_HEADER = ["complaints", "valuations", "subway_entrances"]
EXPORTS = [*WITH_HEADER, "tax_lots", "aqi_readings"]


def read_export(spark: SparkSession, exports_dir: str, name: str) -> DataFrame:
    """One export with the columns and types of its raw table.

    Columns are found by their header names; one that the export lacks is NULL."""
    path, schema = f"{exports_dir.rstrip('/')}/{name}", SCHEMAS[name]
    if name == "aqi_readings":
        return spark.read.schema(schema).csv(path)
    if name == "tax_lots":
        # The outline is all that follows the fourth space.
        parts = F.split("value", " ", 5)
        return spark.read.text(path).select(*[
            F.get(parts, F.lit(k)).try_cast(field.dataType).alias(field.name)
            for k, field in enumerate(schema)])
    raw = read_header_csv(spark, path)
    return raw.select(*[
        (F.col(field.name).try_cast(field.dataType) if field.name in raw.columns
         else F.lit(None).cast(field.dataType)).alias(field.name) for field in schema])


def import_exports(spark: SparkSession, exports_dir: str, tables_dir: str) -> None:
    """Store the exports as the Parquet tables that all jobs read, replacing older ones."""
    for name in EXPORTS:
        write_table(read_export(spark, exports_dir, name), table_path(tables_dir, name),
                    fmt="parquet")
