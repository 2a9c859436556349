"""Jobs over stored count deltas: totals, rankings, look-ups, hours and expiry.

Totals are always folded from the delta log (see
:mod:`echotrack.operators.totals`), so retried batches never count twice and
a total does not depend on how posts were grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.operators import rank as R
from echotrack.operators import totals as TO
from echotrack.plans import inputs
from echotrack.session import scratch_path
from echotrack.streaming.jobs import Layout
from echotrack.streaming.store import TotalsSnapshot

WORD_EDGES = "word_edges"
HASHTAG_EDGES = "hashtag_edges"
PLACES = "places"
# Key the hashtag job wrote for a post without hashtags; never a real tag.
NO_HASHTAGS = "nohashtags"


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded totals per (target, word, key) with the latest write time.

    The delta log is compacted into a snapshot of totals; later batches are
    upserted into that snapshot by :class:`~echotrack.streaming.store.TotalsSnapshot`.
    """
    snapshot = TotalsSnapshot(spark, scratch_path(spark, "totals-snapshot"))
    snapshot.compact(inputs.count_writes(spark, data_dir))
    return snapshot.totals()


def ranked_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total ranked within its (target, word)."""
    t = TO.totals(inputs.count_writes(spark, data_dir))
    return R.numbered(t, ["target", "word"], [F.desc("count"), F.desc("key")]).select("target", "word", "key", "count", "rank")


def ranked_top(writes: DataFrame, target: str, k: int = 10, exclude_keys: tuple[str, ...] = ()) -> DataFrame:
    """The k largest totals of each word for one target: word, key, count, rank."""
    t = TO.totals(writes, target)
    if exclude_keys:
        t = t.where(~F.col("key").isin(*exclude_keys))
    return R.top_k(t, ["word"], k).select("word", "key", "count", "rank")


def top_connections(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k words most often posted with every term."""
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k)
    return top.select("word", F.col("key").alias("neighbour"), "count", "rank")


def top_places(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k places of every term."""
    top = ranked_top(inputs.count_writes(spark, data_dir), PLACES, k)
    return top.select("word", F.col("key").alias("place"), "count", "rank")


def top_hashtag_connections(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k hashtags posted with every term, from the hashtag job's totals."""
    top = ranked_top(inputs.count_writes(spark, data_dir), HASHTAG_EDGES, k, exclude_keys=(NO_HASHTAGS,))
    return top.select("word", F.col("key").alias("tag"), "count", "rank")


def lookup(writes: DataFrame, target: str, word: str, key: str | None = None) -> DataFrame:
    """Stored totals of one term, optionally of one key. The filters reach the scan."""
    src = writes.where((F.col("target") == target) & (F.col("word") == word))
    if key is not None:
        src = src.where(F.col("key") == key)
    return TO.totals(src).select("key", "count")


def lookup_counts(spark: SparkSession, data_dir: str, target: str = WORD_EDGES, word: str = "traffic",
                  key: str | None = None) -> DataFrame:
    """Stored totals of one term, as the dashboard endpoints read them."""
    return lookup(inputs.count_writes(spark, data_dir), target, word, key)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded totals per UTC clock hour of the batch time, with its hour label."""
    return TO.hourly_totals(inputs.count_writes(spark, data_dir))


def ttl_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Totals that expire after 1,200 s without a write, as of the latest batch time
    unless ``as_of`` is given."""
    writes = inputs.count_writes(spark, data_dir)
    if as_of is None:
        as_of = writes.agg(F.max("batch_ts")).first()[0]
    return TO.ttl_totals(writes, F.lit(as_of).cast("timestamp"))


def reset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals of a deployment that held the stored counts and was then reset: none.

    After the reset, streaming jobs start on an empty checkpoint and count only
    posts that arrive later; the registry is untouched.
    """
    layout = Layout(scratch_path(spark, "deployment"))
    writes = inputs.count_writes(spark, data_dir)
    layout.snapshot(spark).compact(writes)
    latest = writes.agg(F.date_format(F.max("batch_ts"), "yyyy-MM-dd HH:mm:ss xxx")).first()[0]
    return layout.reset(spark, latest or "1970-01-01 00:00:00 UTC").snapshot(spark).totals().select("target", "word", "key", "count")
