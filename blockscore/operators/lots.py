"""Tax lots: parsing, de-duplication and the roll-up of lots to city blocks.

A BBL is borough (1 digit), tax block (5) and lot (4); the block key is the
integer of its first six characters. Blocks are described by their total
lot area, their distinct non-zero zips and the centroid of the convex hull
of all lot vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.functions import hull as H
from blockscore.functions.text import block_of_bbl

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
# One vertex of a ring: "(lon,lat)" without spaces.
VERTEX_PATTERN = rf"\({_NUM},{_NUM}\)"
# Points of a hundred of lots that go to the block's hull without a hull of their own.
FEW_POINTS = 1000


def ring_is_valid(ring) -> F.Column:
    """A non-empty sequence of '(lon,lat)' groups with nothing else."""
    ring = F.col(ring) if isinstance(ring, str) else ring
    return (ring.isNotNull() & ring.rlike(VERTEX_PATTERN)
            & (F.regexp_replace(ring, VERTEX_PATTERN, "") == ""))


def ring_vertices(ring) -> F.Column:
    """'(x,y)(x,y)...' -> array<struct<lon:double,lat:double>> in input order."""
    ring = F.col(ring) if isinstance(ring, str) else ring
    pairs = F.regexp_extract_all(ring, F.lit(r"\(([^()]*)\)"), 1)
    return F.transform(pairs, lambda s: F.struct(
        F.substring_index(s, ",", 1).cast("double").alias("lon"),
        F.substring_index(s, ",", -1).cast("double").alias("lat")))


def parse_lots(raw_lots: DataFrame) -> DataFrame:
    """Lots with a parseable ring: (bbl, block, area, zip, ring); NULL zip reads as 0."""
    return (raw_lots
            .where(ring_is_valid("ring"))
            .select("bbl",
                    block_of_bbl("bbl").alias("block"),
                    "area",
                    F.coalesce(F.col("zip"), F.lit(0)).alias("zip"),
                    ring_vertices("ring").alias("ring")))


def malformed_lots(raw_lots: DataFrame) -> DataFrame:
    """Lot rows whose ring text cannot be parsed, kept as listed for review."""
    return raw_lots.where(~F.coalesce(ring_is_valid("ring"), F.lit(False))).select("bbl", "ring")


def distinct_lots(lots: DataFrame) -> DataFrame:
    """One lot per BBL: the smallest by (area, zip, ring compared vertex by vertex).

    ``min`` over a struct is a partial aggregate, so a BBL listed very many
    times is reduced on the map side before the shuffle."""
    smallest = F.min(F.struct("area", "zip", "ring", "block")).alias("v")
    return (lots.groupBy("bbl").agg(smallest)
            .select("bbl", "v.block", "v.area", "v.zip", "v.ring"))


def duplicate_lot_conflicts(raw_lots: DataFrame) -> DataFrame:
    """BBLs listed more than once, with row count and number of distinct versions."""
    version = F.struct("boro", "area", "zip", "ring")
    return (raw_lots.groupBy("bbl")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"))
            .where(F.col("copies") >= 2))


def _merged(parts: DataFrame, keys: list[str], scale: int, above: int = 0) -> DataFrame:
    """One row per ``keys``: sums, distinct zips and the hull of the parts' points, or
    the points themselves if there are no more than ``above``."""
    merged = parts.groupBy(*keys).agg(
        F.sum("area").alias("area"),
        F.array_distinct(F.flatten(F.collect_list("zips"))).alias("zips"),
        F.sum("lots").alias("lots"),
        F.sum("vertices").alias("vertices"),
        F.flatten(F.collect_list("pts")).alias("all_pts"))
    return H.with_hull_arrow(merged, "all_pts", "pts", scale, above).drop("all_pts")


def block_geometry(lots: DataFrame, scale: int = H.DEFAULT_SCALE) -> DataFrame:
    """Roll distinct lots up to blocks.

    A lot number has four digits, so a block has 10,000 distinct lots at most. They are
    merged by hundreds first and the hundreds to blocks, since the hull of hulls is the
    hull: no row gathers more than 100 lots or 100 partial hulls. A hundred with few points
    passes them on, since most blocks have only a lot or two in each.

    Returns block, area, zips, lots, vertices, hull (array<struct<lon,lat>>,
    counter-clockwise), hull_area (square degrees), lon, lat (centroid).
    """
    single = lots.select(
        "block", F.substring("bbl", 7, 2).alias("hundred"), "area",
        F.array(F.col("zip")).alias("zips"),
        F.lit(1).cast("bigint").alias("lots"),
        F.size("ring").cast("bigint").alias("vertices"),
        F.col("ring").alias("pts"))
    level = _merged(_merged(single, ["block", "hundred"], scale, FEW_POINTS), ["block"], scale)
    # Exploding one element makes the centroid a value of its row. As an expression it would
    # be worked out again at each place where a later step uses it.
    level = level.withColumn("centroid", F.explode(F.array(H.polygon_centroid(F.col("pts")))))
    return level.select(
        "block", "area",
        F.array_sort(F.filter("zips", lambda z: z != 0)).cast("array<int>").alias("zips"),
        "lots", "vertices", F.col("pts").alias("hull"),
        H.polygon_area(F.col("pts")).alias("hull_area"),
        "centroid.lon", "centroid.lat")


def block_rollup(lots: DataFrame) -> DataFrame:
    return block_geometry(lots).select("block", "area", "zips", "lots", "vertices")


def block_hulls(lots: DataFrame) -> DataFrame:
    return block_geometry(lots).select("block", "hull", "hull_area")


def merge_blocks(raw_lots: DataFrame) -> DataFrame:
    """Raw lot rows -> one row per block: block, area, zips, lon, lat (hull centroid)."""
    blocks = block_geometry(distinct_lots(parse_lots(raw_lots)))
    return blocks.select("block", "area", "zips", "lon", "lat")


def block_zip_list(blocks: DataFrame) -> DataFrame:
    """Distinct zips over the zip lists of all blocks."""
    return blocks.select(F.explode("zips").alias("zip")).distinct()
