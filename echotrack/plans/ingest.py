"""Ingest jobs: parsing, validation reports, cleaning, capture, subsets and archives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.functions import timeparts as TP
from echotrack.plans import inputs
from echotrack.session import scratch_path
from echotrack.sources import feeds as FD
from echotrack.sources import tables as tb
from echotrack.streaming.store import VersionedTable

# Delay from posting to arrival from which a post counts as late, in milliseconds.
LATE_MS = 3_600_000
# Whole-world box [west, south, east, north]: the feed asks for every geotagged post.
WORLD_BOX = (-180.0, -90.0, 180.0, 90.0)
# Fields the cleaning step reads from a raw post.
CLEANING_FIELDS = ("text", "place", "timestamp_ms")
# Strings the demo subset keeps posts for.
DEMO_KEYWORDS = ("rain", "Storm")

PARSED_COLUMNS = [
    "msg_id", "topic", "received_at", "is_object", "has_created_at", "id_str", "user_id_str", "text", "ts",
    "place_name", "country_code", "lon", "lat",
]


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message as typed columns, malformed and non-status ones kept and marked.

    Malformed messages are also written with their raw value to a quarantine folder under the checkpoint root.
    """
    quarantine(inputs.parsed_raw(spark, data_dir, ("id_str",))).write.parquet(scratch_path(spark, "quarantine"))
    return inputs.parsed_raw(spark, data_dir).select(*PARSED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that are not JSON objects, with their raw value, for inspection."""
    return parsed.where(~F.col("is_object")).select("msg_id", "topic", "received_at", "value")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages kept by the cleaning step and rejected per reason; they add up to all rows."""
    parsed = inputs.parsed_raw(spark, data_dir, CLEANING_FIELDS)
    return parsed.groupBy(FD.raw_reject_reason().alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def clean_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-cleaned messages the clean job can use ('kept') or not, per reason."""
    parsed = FD.parse_clean(tb.read_table(spark, data_dir, tb.CLEAN_FEED), FD.CLEAN_POST_FIELDS)
    return parsed.groupBy(FD.clean_reject_reason().alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows, distinct message ids and distinct payloads.

    Each count is its own aggregation over a pruned scan, deduplicated
    map-side, and the three per-topic results are joined; two distinct
    aggregates in one ``agg`` would instead expand every row once per
    distinct column before the shuffle.
    """
    feed = tb.read_table(spark, data_dir, tb.POST_FEED)
    rows = feed.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    ids = feed.select("topic", "msg_id").distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_ids"))
    values = feed.select("topic", F.sha2("value", 256).alias("digest")).distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_values"))
    return rows.join(ids, "topic").join(values, "topic").select("topic", "rows", "distinct_ids", "distinct_values")


def deduplicated(feed: DataFrame) -> DataFrame:
    """Each post of a raw feed once: msg_id, received_at and value of its earliest copy, and how many copies there were.

    Messages with the same id_str are copies of one post; without one, those
    with the same msg_id are. Posts that any delete notice names are left
    out, and so are messages that are not posts.
    """
    parsed = FD.parse_raw(feed, ("created_at", "id_str", "delete")).where("is_object")
    withdrawn = parsed.where("deleted_id is not null").select(F.col("deleted_id").alias("id_str")).distinct()
    posts = parsed.where("has_created_at").select("id_str", "msg_id", "received_at", "value").join(withdrawn, "id_str", "left_anti")
    unnamed = F.when(F.col("id_str").isNull(), F.col("msg_id"))
    first = F.min_by(F.struct("msg_id", "received_at", "value"), F.struct("received_at", "msg_id"))
    return posts.groupBy("id_str", unnamed.alias("unnamed")).agg(first.alias("first"), F.count(F.lit(1)).alias("copies")).select("first.*", "copies")


def deduplicated_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw archive with each post once; a rerun on the same table replaces its output by a new version."""
    archive = VersionedTable(spark, scratch_path(spark, "deduplicated-archive"))
    archive.write(deduplicated(tb.read_table(spark, data_dir, tb.POST_FEED)))
    return archive.read()


def late_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival hour: posts, posts an hour or more late, largest delay."""
    parsed = inputs.parsed_raw(spark, data_dir, ("timestamp_ms",)).where(F.col("is_object") & F.col("ts").isNotNull())
    delay_ms = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1000))
    return (
        parsed.select("topic", TP.utc_hour("received_at").alias("hour"), delay_ms.alias("delay_ms"))
        .groupBy("topic", "hour")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("delay_ms") >= LATE_MS, 1)).alias("late_posts"),
            F.max("delay_ms").cast("bigint").alias("max_delay_ms"),
        )
    )


def classify_raw(parsed: DataFrame) -> DataFrame:
    """Attach the cleaning result to parsed raw messages: reason, and for kept
    ones the flat post (ASCII text with case kept, hashtags, place label, time)."""
    s = T.ascii_only("text")
    kept = F.col("reason") == "kept"
    return parsed.withColumn("reason", FD.raw_reject_reason()).select(
        "msg_id",
        "value",
        "reason",
        F.when(kept, s).alias("text"),
        F.when(kept, T.hashtags(s)).alias("hashtags"),
        F.when(kept, T.place_label(T.ascii_only("place_name"), T.ascii_only("country_code"))).alias("place"),
        F.when(kept, F.col("time_text")).alias("time"),
    )


def clean_archive(spark: SparkSession, feed: DataFrame, out_dir: str) -> dict:
    """Clean raw messages into flat posts and write them under ``out_dir``.

    Writes ``classified`` (every message with its reason), ``posts`` (kept
    posts as JSON lines {text, hashtags, place, time}) and ``rejects``
    (rejected messages with their reason). Each output is overwritten, so a
    rerun replaces it. The rows read, kept and rejected are counted while the
    classified table is written, stored as ``report`` and returned.
    """
    classified = classify_raw(FD.parse_raw(feed, CLEANING_FIELDS))
    report = Observation("clean_report")
    observed = classified.observe(
        report,
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("reason") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("reason") != "kept", 1)).alias("rejected"),
    )
    path = os.path.join(out_dir, "classified")
    observed.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(F.col("reason") == "kept").select("text", "hashtags", "place", "time").write.mode("overwrite").json(
        os.path.join(out_dir, "posts")
    )
    stored.where(F.col("reason") != "kept").select("msg_id", "reason", "value").write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejects")
    )
    metrics = report.get
    counts = spark.createDataFrame([(metrics["read"], metrics["kept"], metrics["rejected"])], "read BIGINT, kept BIGINT, rejected BIGINT")
    counts.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "report"))
    return {"read": metrics["read"], "kept": metrics["kept"], "rejected": metrics["rejected"], "path": path}


def clean_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived raw feed; return the kept posts with their message ids."""
    out = scratch_path(spark, "clean-archive")
    report = clean_archive(spark, tb.read_table(spark, data_dir, tb.POST_FEED), out)
    stored = spark.read.parquet(report["path"])
    return stored.where(F.col("reason") == "kept").select("msg_id", "text", "hashtags", "place", "time")


def keyword_subset(feed: DataFrame, keywords: tuple[str, ...] | list[str]) -> DataFrame:
    """Pre-cleaned rows whose text contains any keyword (case-sensitive substring)."""
    parsed = FD.parse_clean(feed, ("text",)).where(F.col("is_object") & F.col("text").isNotNull())
    return parsed.where(T.contains_any("text", list(keywords))).select("msg_id", "value")


def keyword_subset_job(spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = DEMO_KEYWORDS) -> DataFrame:
    """Write a demo subset of the pre-cleaned feed as JSON lines and return it."""
    subset = keyword_subset(tb.read_table(spark, data_dir, tb.CLEAN_FEED), keywords)
    path = scratch_path(spark, "subset")
    subset.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.select("value").write.mode("overwrite").text(path + "-lines")
    return stored


def in_box(box: tuple[float, float, float, float]):
    """Status messages inside a [west, south, east, north] box.

    A post with a point passes when the point lies in the box, bounds
    inclusive. Without a point it passes when its place's bounding ring
    overlaps the box in both longitude and latitude.
    """
    west, south, east, north = box
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    point_in = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    lons = F.transform("ring", lambda p: p[0])
    lats = F.transform("ring", lambda p: p[1])
    ring_ok = F.col("ring").isNotNull() & (F.size("ring") > 0)
    overlap = (
        (F.array_min(lons) <= east) & (F.array_max(lons) >= west) & (F.array_min(lats) <= north) & (F.array_max(lats) >= south)
    )
    return F.when(has_point, point_in).otherwise(F.coalesce(ring_ok & overlap, F.lit(False)))


def live_capture(feed: DataFrame, box: tuple[float, float, float, float] = WORLD_BOX) -> DataFrame:
    """Status messages of the live feed inside the box, value unchanged."""
    parsed = FD.parse_raw(feed, ("created_at", "place", "coordinates"))
    return parsed.where(F.col("has_created_at") & in_box(box)).select("msg_id", "value")


def publish(df: DataFrame, sink_format: str, target: str, options: dict | None = None) -> None:
    """Publish the ``value`` column as messages: to a topic with ``kafka``, or as
    text lines added to a folder for any file format."""
    writer = df.select(F.col("value").cast("string").alias("value")).write.options(**(options or {}))
    if sink_format == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").text(target)


def live_capture_job(spark: SparkSession, data_dir: str, box: tuple[float, float, float, float] = WORLD_BOX,
                     sink_format: str = "text") -> DataFrame:
    """Keep status messages inside the box and publish them to the post topic."""
    kept = live_capture(tb.read_table(spark, data_dir, tb.POST_FEED), box)
    path = scratch_path(spark, "captured")
    kept.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    publish(stored, sink_format, path + "-topic")
    return stored


def archive_union(feed: DataFrame, paths: DataFrame) -> DataFrame:
    """Concatenate archive files given as a list, keeping duplicates.

    ``paths`` has list_pos and path; a path listed three times contributes its
    messages three times, a path with no messages contributes nothing.
    """
    return feed.join(paths.withColumnRenamed("path", "archive_path"), "archive_path").select(
        F.col("list_pos").cast("int").alias("list_pos"), "msg_id", "archive_path", "value"
    )


def read_archive_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON-lines archive files in list order, one scan per entry, repeats kept."""
    parts = [
        spark.read.text(p).select(F.lit(i + 1).alias("list_pos"), F.lit(p).alias("archive_path"), F.col("value"))
        for i, p in enumerate(paths)
    ]
    if not parts:
        return spark.createDataFrame([], "list_pos INT, archive_path STRING, value STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_archive_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, with the file it came from."""
    return spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.input_file_name().alias("archive_path"), "value"
    )


def archive_stream(stream: DataFrame, allow: list[str] | None = None, deny: list[str] | None = None) -> DataFrame:
    """Messages of allowed topics laid out for archiving, value unchanged."""
    kept = stream
    if allow is not None:
        kept = kept.where(F.col("topic").isin(*allow))
    if deny:
        kept = kept.where(~F.col("topic").isin(*deny))
    return kept.select("topic", TP.utc_day("received_at").alias("archive_date"), "msg_id", "received_at", "value")


def start_topic_archive(stream: DataFrame, out_dir: str, checkpoint: str, allow: list[str] | None = None,
                        deny: list[str] | None = None, trigger: dict | None = None):
    """Archive a message stream to Parquet files partitioned by topic and date.

    The file sink records every committed batch, so a restart from the
    checkpoint archives only messages not archived yet.
    """
    return (
        archive_stream(stream, allow, deny)
        .writeStream.format("parquet")
        .partitionBy("topic", "archive_date")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def topic_archive_job(spark: SparkSession, data_dir: str, allow: list[str] | None = None,
                      deny: list[str] | None = None) -> DataFrame:
    """Archive the stored post feed by topic and arrival date; return what was archived."""
    from echotrack.plans.streams import POST_FEED_SCHEMA
    from echotrack.streaming.jobs import table_source

    root = scratch_path(spark, "topic-archive")
    stream = table_source(data_dir, tb.POST_FEED, POST_FEED_SCHEMA).read(spark)
    start_topic_archive(stream, root + "/archive", root + "/checkpoint", allow, deny).awaitTermination()
    return spark.read.parquet(root + "/archive").select("topic", "archive_date", "msg_id", "received_at", "value")
