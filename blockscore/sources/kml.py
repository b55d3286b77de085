"""Export of scored lots as a KML 2.2 map.

The document is written as text part files: the header in the first part,
one Placemark per lot in order of ``cartodb_id`` and the footer in the last.
Rows are range-partitioned on (section, id), so concatenating the part files
in name order yields one valid XML document and no task gathers all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.functions.curves import fixed_decimals

# Fields of the exported placemarks: name and KML type.
KML_FIELDS = [("cartodb_id", "int"), ("block", "int"), ("crimeScore", "float"),
              ("metroScore", "float"), ("airScore", "float"), ("propertyValue", "float"),
              ("error", "float")]

_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<kml xmlns="http://www.opengis.net/kml/2.2">\n'
    '<Document id="root_doc">\n'
    '<Schema name="scores" id="scores">\n'
    + "".join(f'\t<SimpleField name="{n}" type="{t}"></SimpleField>\n' for n, t in KML_FIELDS)
    + '</Schema>\n'
    '<Folder><name>scores</name>')
_FOOTER = '</Folder>\n</Document></kml>'


def placemark(row_cols: dict[str, F.Column], coordinates: F.Column) -> F.Column:
    """One Placemark element as text."""
    data = F.concat(*[F.concat(F.lit(f'\t\t<SimpleData name="{n}">'),
                               fixed_decimals(row_cols[n], 4) if kind == "float"
                               else row_cols[n].cast("string"), F.lit("</SimpleData>\n"))
                      for n, kind in KML_FIELDS])
    return F.concat(
        F.lit('<Placemark>\n\t<ExtendedData><SchemaData schemaUrl="#scores">\n'),
        data,
        F.lit('\t</SchemaData></ExtendedData>\n\t<Polygon><outerBoundaryIs><LinearRing>'
              '<coordinates>'),
        coordinates,
        F.lit('</coordinates></LinearRing></outerBoundaryIs></Polygon>\n</Placemark>'))


def export_kml(scored_lots: DataFrame, path: str) -> None:
    """Write scored lots (cartodb_id, block, crime_score, metro_score, air_score,
    property_value, error, coordinates) as a KML document in text part files."""
    cols = {"cartodb_id": F.col("cartodb_id"), "block": F.col("block"),
            "crimeScore": F.col("crime_score"), "metroScore": F.col("metro_score"),
            "airScore": F.col("air_score"), "propertyValue": F.col("property_value"),
            "error": F.col("error")}
    body = scored_lots.select(F.lit(1).alias("section"), F.col("cartodb_id").alias("id"),
                              placemark(cols, F.col("coordinates")).alias("value"))
    spark = scored_lots.sparkSession
    ends = spark.createDataFrame([(0, 0, _HEADER), (2, 0, _FOOTER)],
                                 "section int, id bigint, value string")
    doc = ends.unionByName(body)
    (doc.repartitionByRange("section", "id")
        .sortWithinPartitions("section", "id")
        .select("value")
        .write.mode("overwrite").text(path))


def read_kml(spark: SparkSession, path: str) -> DataFrame:
    """The placemarks of a written map: ``cartodb_id``, ``block``, the five scores as they
    are written, and ``ring``, the outline's vertices in order.

    The text is cut at the ends of placemarks, so a large document is read in parallel."""
    field = lambda name: F.regexp_extract("value", f'<SimpleData name="{name}">([^<]*)<', 1)
    names = ["crime_score", "metro_score", "air_score", "property_value", "error"]
    outline = F.regexp_extract("value", "<coordinates>([^<]*)<", 1)
    number = lambda vertex, k: F.split(vertex, ",")[k].cast("double")
    return (spark.read.option("lineSep", "</Placemark>").text(path)
            .where(F.contains("value", F.lit("<Placemark>")))
            .select(field("cartodb_id").cast("bigint").alias("cartodb_id"),
                    field("block").cast("int").alias("block"),
                    *[field(kml).alias(name) for name, (kml, _) in zip(names, KML_FIELDS[2:])],
                    F.transform(F.split(F.trim(outline), r"\s+"), lambda v: F.struct(
                        number(v, 0).alias("lon"), number(v, 1).alias("lat"))).alias("ring")))
