"""Jobs over the term registry, term requests and the stop-word file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.operators import rank as R
from echotrack.plans import inputs
from echotrack.session import scratch_path
from echotrack.sources import terms as TR
from echotrack.streaming.store import VersionedTable

# Lifetime of an entry in the log of requested terms, in seconds.
TERM_LOG_SECONDS = 600
# Default instant at which registry_as_of reconstructs the registry.
DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word file as a clean set of words (case kept)."""
    return inputs.stop_list(spark, data_dir)


def active_terms(spark: SparkSession, data_dir: str, user_only: bool = False) -> DataFrame:
    """Tracked terms, one row per word, from its earliest registration."""
    reg = TR.earliest_registration(inputs.tracked(spark, data_dir))
    if user_only:
        reg = reg.where(F.col("degree") == 1)
    return reg.select(*TR.REGISTRY_COLUMNS)


def term_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked terms numbered in the order they were added."""
    terms = R.numbered(TR.term_times(inputs.tracked(spark, data_dir)), [], [F.asc("registered_at"), F.asc("word")], rank_col="position")
    return terms.select("word", "position", "registered_at")


def recent_terms(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Terms requested within the 600 s before ``as_of`` (default: the latest request)."""
    req = inputs.requests(spark, data_dir)
    if as_of is None:
        as_of = req.agg(F.max("requested_at")).first()[0]
    t = F.lit(as_of).cast("timestamp")
    window = req.where((F.col("requested_at") > t - F.expr(f"INTERVAL {TERM_LOG_SECONDS} SECONDS")) & (F.col("requested_at") <= t))
    return TR.request_terms(window).groupBy("word").agg(F.max("requested_at").alias("last_requested_at"))


def registry_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The registry as it stood at ``as_of``: stored rows and requests received by then."""
    t = F.lit(as_of).cast("timestamp")
    tracked = inputs.tracked(spark, data_dir).where(F.col("registered_at") <= t)
    req = inputs.requests(spark, data_dir).where(F.col("requested_at") <= t)
    return TR.term_times(tracked, req)


def register_terms(registry: VersionedTable, tracked: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert requests into the registry table and return the new version.

    The current version is the base (the stored rows when the table is new).
    Each word appears once, from its earliest source, so registering the same
    requests again writes the same registry.
    """
    current = registry.read()
    base = tracked if current is None else current
    registry.write(TR.merge_requests(base, requests))
    return registry.read()


def term_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all term requests into the registry: each word once, earliest registration."""
    registry = VersionedTable(spark, scratch_path(spark, "registry"))
    return register_terms(registry, inputs.tracked(spark, data_dir), inputs.requests(spark, data_dir))


def forget(registry: VersionedTable) -> DataFrame:
    """Replace the registry with an empty version of the same columns.

    Matching stops because jobs read the newest version; count tables are not
    touched.
    """
    current = registry.read()
    registry.write(current.limit(0))
    return registry.read()


def forget_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget every tracked term of a registry built from the stored rows."""
    registry = VersionedTable(spark, scratch_path(spark, "registry"))
    registry.write(TR.earliest_registration(inputs.tracked(spark, data_dir)).select(*TR.REGISTRY_COLUMNS))
    return forget(registry)
