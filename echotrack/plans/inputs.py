"""Typed inputs shared by the jobs, read from a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echotrack.sources import feeds, terms
from echotrack.sources import tables as tb


def clean_posts(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = feeds.CLEAN_POST_FIELDS) -> DataFrame:
    """Usable pre-cleaned posts, every row counted (replays included)."""
    return feeds.clean_posts(tb.read_table(spark, data_dir, tb.CLEAN_FEED), fields)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts with text and a place, repeated rows kept."""
    return feeds.raw_posts(tb.read_table(spark, data_dir, tb.POST_FEED))


def parsed_raw(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = feeds.RAW_FIELDS) -> DataFrame:
    """Every raw message with the chosen top-level fields parsed."""
    return feeds.parse_raw(tb.read_table(spark, data_dir, tb.POST_FEED), fields)


def tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.TRACKED_TERMS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.TERM_REQUESTS)


def all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered words, registration time ignored."""
    return terms.distinct_terms(tracked(spark, data_dir))


def stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.stop_words(tb.read_table(spark, data_dir, tb.STOP_WORDS))


def count_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.COUNT_WRITES)
