"""Finding the smallest of many boxes around a point.

Boxes and points meet in grids of cells whose sides are powers of two, in
degrees. A box lies in the grid whose cells are just larger than itself, so it
covers four cells at most, and a point looks up one cell in every grid. The
join on cells thus tests few boxes for a point, whether boxes are as small as a
street or as large as a continent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINEST, COARSEST = -7, 9  # powers of two of the cells' sides; larger boxes lie in one cell that covers everything


def box_of_ring(ring: Column) -> Column:
    """(west, south, east, north) of a ring of [longitude, latitude] points.

    A ring over 180 degrees wide crosses the 180° meridian, so its box runs
    east from the smallest positive longitude to the largest negative one, and
    ``west`` is greater than ``east``.
    """
    lons, lats = F.transform(ring, lambda p: p[0]), F.transform(ring, lambda p: p[1])
    crosses = F.array_max(lons) - F.array_min(lons) > 180
    west = F.when(crosses, F.array_min(F.filter(lons, lambda x: x > 0))).otherwise(F.array_min(lons))
    east = F.when(crosses, F.array_max(F.filter(lons, lambda x: x < 0))).otherwise(F.array_max(lons))
    return F.struct(west.alias("west"), F.array_min(lats).alias("south"), east.alias("east"), F.array_max(lats).alias("north"))


def _cell(place: Column, level: Column) -> Column:
    return F.when(level > COARSEST, 0).otherwise(F.floor(place / F.pow(F.lit(2.0), level))).cast("bigint")


def smallest_boxes(points: DataFrame, boxes: DataFrame, label: str = "label") -> DataFrame:
    """(lon, lat, label) of the smallest box that has each point inside or on its edge.

    ``points`` has lon and lat, ``boxes`` west, south, east, north and ``label``,
    which may be a struct. Of boxes of the same size the one with the smallest
    label counts. Repeated points and boxes change nothing; points outside all
    boxes and rows with nulls have no result.
    """
    width = F.when(F.col("west") <= F.col("east"), F.col("east") - F.col("west")).otherwise(F.col("east") + 360 - F.col("west"))
    boxes = boxes.select("west", "south", "east", "north", label).dropna().distinct()
    boxes = boxes.withColumn("area", width * (F.col("north") - F.col("south")))

    def part(west: Column, east: Column) -> Column:
        return F.struct(west.alias("from"), east.alias("to"))

    # A box across the meridian is tested in two parts, which have no point in common.
    west, east = F.col("west"), F.col("east")
    parts = F.when(west <= east, F.array(part(west, east))).otherwise(F.array(part(west, F.lit(180.0)), part(F.lit(-180.0), east)))
    size = F.greatest(F.col("part.to") - F.col("part.from"), F.col("north") - F.col("south"))
    level = F.when(size <= 2.0**FINEST, FINEST).when(size > 2.0**COARSEST, COARSEST + 1).otherwise(F.ceil(F.log2(size))).cast("int")
    filed = boxes.withColumn("part", F.explode(parts)).withColumn("level", level)
    for cell, low, high in (("x", "part.from", "part.to"), ("y", "south", "north")):
        filed = filed.withColumn(cell, F.explode(F.sequence(_cell(F.col(low), F.col("level")), _cell(F.col(high), F.col("level")))))

    levels = F.explode(F.sequence(F.lit(FINEST), F.lit(COARSEST + 1)))
    places = points.select("lon", "lat").dropna().distinct().withColumn("level", levels)
    places = places.withColumn("x", _cell(F.col("lon"), F.col("level"))).withColumn("y", _cell(F.col("lat"), F.col("level")))
    inside = F.col("lon").between(F.col("part.from"), F.col("part.to")) & F.col("lat").between(F.col("south"), F.col("north"))
    found = places.join(filed, ["level", "x", "y"]).where(inside)
    return found.groupBy("lon", "lat").agg(F.min(F.struct("area", label)).alias("best")).select("lon", "lat", F.col(f"best.{label}").alias(label))
