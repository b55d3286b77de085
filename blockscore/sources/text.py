"""Delimited text tables: cleaned data, the block table and single-score tables.

Writers replace earlier output (``mode('overwrite')``); Spark's commit
protocol leaves a ``_SUCCESS`` marker only when the whole table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscore.functions.curves import fixed_decimals


def write_table(df: DataFrame, path: str, header: bool = False, fmt: str = "csv") -> None:
    """Replace ``path`` with ``df`` as quoted CSV (or Parquet with fmt='parquet')."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        # Spark would strip white space around values by default.
        (writer.option("header", header).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quoted CSV with a header, every column as text. Quoted values may hold line breaks,
    so a file is read by one task: give large tables as several files."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(path))


# --- block table: block,area,"z1, z2","(lon,lat)" --------------------------------

BLOCK_TABLE_SCHEMA = T.StructType([
    T.StructField("block", T.IntegerType()), T.StructField("area", T.LongType()),
    T.StructField("zips", T.StringType()), T.StructField("centroid", T.StringType())])


def write_block_table(blocks: DataFrame, path: str) -> None:
    """Write blocks as ``block,area,"z1, z2","(lon,lat)"`` without a header."""
    out = blocks.select(
        "block", "area",
        F.array_join(F.col("zips").cast("array<string>"), ", ").alias("zips"),
        F.concat(F.lit("("), F.col("lon").cast("string"), F.lit(","),
                 F.col("lat").cast("string"), F.lit(")")).alias("centroid"))
    write_table(out, path)


def read_block_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a block table back: block, area, zips array<int>, lon, lat."""
    raw = spark.read.schema(BLOCK_TABLE_SCHEMA).option("escape", '"').csv(path)
    zips = F.when(F.coalesce(F.length("zips"), F.lit(0)) == 0, F.array().cast("array<int>")) \
        .otherwise(F.transform(F.split("zips", ","), lambda z: F.trim(z).cast("int")))
    point = r"^\(([^,]*),([^)]*)\)$"
    return raw.select("block", "area", zips.alias("zips"),
                      F.regexp_extract("centroid", point, 1).cast("double").alias("lon"),
                      F.regexp_extract("centroid", point, 2).cast("double").alias("lat"))


# --- single-score tables: block,score at four decimals ---------------------------

def write_score_table(scores: DataFrame, path: str, value: str = "score") -> None:
    out = scores.where(F.col(value).isNotNull()).select(
        "block", fixed_decimals(F.col(value), 4).alias("score"))
    write_table(out, path)


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    schema = "block int, score double"
    return spark.read.schema(schema).csv(path)
