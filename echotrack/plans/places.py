"""Recovering the place of posts that only carry a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.operators.boxes import box_of_ring, smallest_boxes
from echotrack.plans import inputs
from echotrack.plans.ingest import CLEANING_FIELDS
from echotrack.session import scratch_path


def recovered_posts(parsed: DataFrame) -> DataFrame:
    """Posts with text and a position but no usable place, with the place around their position.

    ``parsed`` are raw messages with text, place and coordinates. Places are
    learned from the bounding boxes in the same messages; the smallest box
    around a position names it, and a position outside all boxes leaves the
    place null. All columns stay, with place_name and country_code filled in,
    so the cleaning step takes the result as it takes any parsed messages.
    ``place`` is their label in ASCII.
    """
    named = parsed.where((F.col("place_name") != "") & (F.col("country_code") != "") & (F.size("ring") > 0))
    label = T.place_label(T.ascii_only("place_name"), T.ascii_only("country_code"))
    names = F.struct(label.alias("place"), F.col("place_name").alias("name"), F.col("country_code").alias("code"))
    boxes = named.select(names.alias("label"), box_of_ring(F.col("ring")).alias("box")).select("label", "box.*")

    unplaced = parsed.where(F.col("text").isNotNull() & (F.col("place_name").isNull() | F.col("country_code").isNull()))
    unplaced = unplaced.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    found = unplaced.join(smallest_boxes(unplaced, boxes), ["lon", "lat"], "left")
    filled = {"place_name": F.col("label.name"), "country_code": F.col("label.code"), "place": F.col("label.place")}
    return found.withColumns(filled).select(*parsed.columns, "place")


def place_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the posts whose place can be recovered, ready for cleaning, and returns the place of every post without one."""
    path = scratch_path(spark, "recovered-posts")
    recovered_posts(inputs.parsed_raw(spark, data_dir, (*CLEANING_FIELDS, "coordinates"))).write.parquet(path)
    return spark.read.parquet(path).select("msg_id", "place")
