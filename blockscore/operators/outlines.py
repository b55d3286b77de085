"""Which lot outlines hold a position.

Outlines differ in size by orders of magnitude, so there is no one grid for them. Each
outline lies on the grid whose cells are just as large as it is, where it touches four cells
at most. A position looks into its one cell of every grid in use. The exact test is an
even-odd count of the edges that a ray from the position crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells have sides of 2**level degrees; the smallest are some 20 metres wide.
SMALLEST_LEVEL = -12


def _cell(x: Column, level: Column) -> Column:
    return F.floor(x / F.pow(F.lit(2.0), level))


def outline_cells(lots: DataFrame) -> DataFrame:
    """``lots`` with the level and the cells that their ``ring`` touches, one row per cell."""
    lons, lats = F.col("ring.lon"), F.col("ring.lat")
    box = {"west": F.array_min(lons), "east": F.array_max(lons),
           "south": F.array_min(lats), "north": F.array_max(lats)}
    boxed = lots.select("*", *(c.alias(name) for name, c in box.items()))
    size = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.greatest(F.coalesce(F.ceil(F.log2(size)), F.lit(SMALLEST_LEVEL)), F.lit(SMALLEST_LEVEL))
    return (boxed.withColumn("level", level.cast("int"))
            .withColumn("cx", F.explode(F.sequence(_cell(F.col("west"), F.col("level")),
                                                   _cell(F.col("east"), F.col("level")))))
            .withColumn("cy", F.explode(F.sequence(_cell(F.col("south"), F.col("level")),
                                                   _cell(F.col("north"), F.col("level"))))))


def holds(ring: Column, lon: Column, lat: Column) -> Column:
    """Whether the closed outline ``ring`` holds the position; its edges belong to it.

    Where the outline crosses itself, what an odd number of edges separates from outside is
    inside."""
    edges = F.zip_with(ring, F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def touches(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        turn = ((b["lon"] - a["lon"]) * (lat - a["lat"]) - (b["lat"] - a["lat"]) * (lon - a["lon"]))
        return ((turn == 0) & lon.between(F.least(a["lon"], b["lon"]), F.greatest(a["lon"], b["lon"]))
                & lat.between(F.least(a["lat"], b["lat"]), F.greatest(a["lat"], b["lat"])))

    def crosses(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        at = a["lon"] + F.try_divide((b["lon"] - a["lon"]) * (lat - a["lat"]), b["lat"] - a["lat"])
        return ((a["lat"] > lat) != (b["lat"] > lat)) & (lon < at)

    return F.exists(edges, touches) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def lots_at(positions: DataFrame, lots: DataFrame) -> DataFrame:
    """``lon, lat, bbl, block`` for each distinct position and each lot that holds it.

    ``lots``: ``bbl, block, ring``. Overlapping lots each give a row."""
    outlines = outline_cells(lots.select("bbl", "block", "ring"))
    levels = [r.level for r in outlines.select("level").distinct().collect()]  # one per size
    points = (positions.select("lon", "lat").distinct()
              .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))))
    points = points.select("*", _cell(F.col("lon"), F.col("level")).alias("cx"),
                           _cell(F.col("lat"), F.col("level")).alias("cy"))
    return (points.join(outlines, ["level", "cx", "cy"])
            .where(F.col("lon").between(F.col("west"), F.col("east"))
                   & F.col("lat").between(F.col("south"), F.col("north"))
                   & holds(F.col("ring"), F.col("lon"), F.col("lat")))
            .select("lon", "lat", "bbl", "block"))
