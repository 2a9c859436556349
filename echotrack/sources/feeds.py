"""Parsing the post feeds into typed columns.

Both feeds carry one JSON message per row in ``value``. Each message is parsed
once with ``from_json`` into VARIANT fields; text that is not one JSON object is
marked instead of failing the job, and every typed field is
null when it is absent, null or of another JSON type.

The parse sits inside a generator (``inline_outer`` of a one-element array).
Filters on parsed fields therefore stay above it instead of being pushed
below with the parse copied into each predicate, so every message is parsed
exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.functions import jsonval as J
from echotrack.functions import text as T

_IS_OBJECT = "_is_object"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Top-level fields of a raw post that the jobs read.
RAW_FIELDS = ("created_at", "id_str", "text", "timestamp_ms", "user", "place", "coordinates")
# Fields enough to tell posts with text and a place apart.
POST_FIELDS = ("text", "place")
# Fields of a pre-cleaned post; the stored hashtag list is parsed only when asked for.
CLEAN_FIELDS = ("text", "hashtags", "place", "time")
CLEAN_POST_FIELDS = ("text", "place", "time")


def _parse(feed: DataFrame, schema: str) -> DataFrame:
    """All feed columns plus one VARIANT column per schema field, parsed once."""
    # A value counts only if it is exactly one object. In an array before an empty object it then is the first of two
    # elements; a bracket inside the value that closes the array early leaves one.
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit(",{}]"))
    parsed = F.from_json(wrapped, f"array<struct<{schema}>>", _JSON_OPTIONS)
    marked = F.transform(F.slice(parsed, 1, 1), lambda message: message.withField(_IS_OBJECT, F.lit(True)))
    return feed.select("*", F.inline_outer(F.when((F.size(parsed) == 2) & parsed[0].isNotNull(), marked)))


def _is_object() -> Column:
    return F.coalesce(_IS_OBJECT, F.lit(False))


def parse_raw(feed: DataFrame, fields: tuple[str, ...] = RAW_FIELDS) -> DataFrame:
    """Raw post messages to typed columns, one row per message, repeats kept.

    Adds: is_object, has_created_at, id_str, user_id_str, text, ts (from
    timestamp_ms, epoch milliseconds), time_text (timestamp_ms as text),
    has_time, place_name, country_code, lon, lat and ring (the outer ring of
    the place's bounding box as [lon, lat] pairs), and deleted_id (the post
    that a delete notice withdraws). Only the top-level
    ``fields`` are parsed; columns that need another field are null, so a job
    parses no more of each message than it uses.
    """
    schema = ", ".join(f"{f}: VARIANT" for f in fields)
    parsed = _parse(feed, schema)

    def p(name: str) -> Column:
        return F.col(name) if name in fields else F.lit(None).cast("variant")

    is_obj = _is_object()
    place = p("place")
    return parsed.select(
        *[c for c in feed.columns],
        is_obj.alias("is_object"),
        (is_obj & p("created_at").isNotNull()).alias("has_created_at"),
        J.json_string(p("id_str")).alias("id_str"),
        J.json_string(J.field(p("user"), "$.id_str")).alias("user_id_str"),
        J.json_string(p("text")).alias("text"),
        J.epoch_millis_ts(p("timestamp_ms")).alias("ts"),
        F.try_variant_get(p("timestamp_ms"), "$", "string").alias("time_text"),
        J.json_present(p("timestamp_ms")).alias("has_time"),
        J.json_string(J.field(place, "$.name")).alias("place_name"),
        J.json_string(J.field(place, "$.country_code")).alias("country_code"),
        J.json_number(J.field(p("coordinates"), "$.coordinates[0]")).alias("lon"),
        J.json_number(J.field(p("coordinates"), "$.coordinates[1]")).alias("lat"),
        J.json_string(J.field(p("delete"), "$.status.id_str")).alias("deleted_id"),
        F.try_variant_get(place, "$.bounding_box.coordinates[0]", "array<array<double>>").alias("ring"),
    )


def raw_posts(feed: DataFrame) -> DataFrame:
    """Raw messages that are posts: objects with text, place name and country code.

    ``place`` is the raw job's label: lower-cased 'name, cc' with characters
    above U+007F deleted.
    """
    parsed = parse_raw(feed, POST_FIELDS)
    return parsed.where(
        F.col("is_object") & F.col("text").isNotNull() & F.col("place_name").isNotNull() & F.col("country_code").isNotNull()
    ).withColumn("place", F.lower(T.place_label(T.ascii_only("place_name"), T.ascii_only("country_code"))))


def parse_clean(feed: DataFrame, fields: tuple[str, ...] = CLEAN_FIELDS) -> DataFrame:
    """Pre-cleaned messages to typed columns: is_object, text, place, hashtags,
    has_time and ts (the time field as epoch milliseconds). Only ``fields``
    are parsed; columns that need another field are null."""
    schema = ", ".join(f"{f}: VARIANT" for f in fields)
    parsed = _parse(feed, schema)

    def p(name: str) -> Column:
        return F.col(name) if name in fields else F.lit(None).cast("variant")

    return parsed.select(
        *[c for c in feed.columns],
        _is_object().alias("is_object"),
        J.json_string(p("text")).alias("text"),
        J.json_string(p("place")).alias("place"),
        F.try_variant_get(p("hashtags"), "$", "array<string>").alias("hashtags"),
        J.json_present(p("time")).alias("has_time"),
        J.epoch_millis_ts(p("time")).alias("ts"),
    )


def clean_posts(feed: DataFrame, fields: tuple[str, ...] = CLEAN_POST_FIELDS) -> DataFrame:
    """Pre-cleaned messages usable as posts: JSON objects with string text and place."""
    return parse_clean(feed, fields).where(F.col("is_object") & F.col("text").isNotNull() & F.col("place").isNotNull())


def clean_reject_reason() -> Column:
    """Why the clean job cannot use a parsed pre-cleaned message, or 'kept'."""
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("text").isNull(), "missing_text")
        .when(F.col("place").isNull(), "missing_place")
        .when(~F.col("has_time"), "missing_time")
        .otherwise("kept")
    )


def raw_reject_reason() -> Column:
    """Why the cleaning step rejects a parsed raw message, or 'kept'."""
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("text").isNull(), "missing_text")
        .when(F.col("place_name").isNull() | F.col("country_code").isNull(), "missing_place")
        .when(~F.col("has_time"), "missing_time")
        .when(T.has_bare_hash(T.ascii_only("text")), "bare_hash")
        .otherwise("kept")
    )
