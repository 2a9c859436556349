"""Stored totals built from per-batch count deltas.

Streaming jobs write one delta row per key per micro-batch. A batch that is
retried writes the same rows again, so deltas are first folded to one row per
(run_id, batch_id, target, word, key), keeping the largest delta, and only
then summed. Both steps are grouped aggregates with map-side partial
aggregation: the first groups by batch as well, so a hot key spreads over
many groups, and the second sums inside each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echotrack.functions import timeparts as TP

BATCH_KEY = ["run_id", "batch_id", "target", "word", "key"]
TOTAL_KEY = ["target", "word", "key"]
TTL_SECONDS = 1200


def fold_batches(writes: DataFrame) -> DataFrame:
    """One row per batch and key: a replayed batch counts once, with its largest delta.

    Rows with a null key are dropped.
    """
    return (
        writes.where(F.col("key").isNotNull())
        .groupBy(*BATCH_KEY)
        .agg(F.max("delta").alias("delta"), F.max("batch_ts").alias("batch_ts"))
    )


def totals(writes: DataFrame, target: str | None = None) -> DataFrame:
    """Folded totals per (target, word, key) with the time of the latest write."""
    return sum_folded(fold_batches(writes if target is None else writes.where(F.col("target") == target)))


def sum_folded(folded: DataFrame) -> DataFrame:
    """Totals of writes that have one row per batch and key."""
    return folded.groupBy(*TOTAL_KEY).agg(F.sum("delta").alias("count"), F.max("batch_ts").alias("last_write"))


def hourly_totals(writes: DataFrame) -> DataFrame:
    """Folded totals per clock hour of the batch time, with a 'yyyy-MM-dd HH' label."""
    hour = TP.utc_hour("batch_ts")
    return (
        fold_batches(writes)
        .groupBy(hour.alias("hour"), *TOTAL_KEY)
        .agg(F.sum("delta").alias("count"))
        .select("hour", TP.utc_hour_label("hour").alias("hour_label"), *TOTAL_KEY, "count")
    )


def expiring_totals(events: DataFrame, keys: list[str], time_col: str, value_col: str | None,
                    as_of: Column, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Totals that expire when idle.

    Each key's writes, sorted by time, fall into runs: a gap of ``ttl_seconds``
    or more since the previous write starts a new run. A key is alive when
    ``as_of - last write < ttl_seconds``; its total is the sum of the values
    written in its last run (each row counts 1 when ``value_col`` is None).

    Times are first cut into buckets of ``ttl_seconds`` and aggregated per
    (key, bucket), with partial aggregation before the shuffle. Inside one
    bucket every gap is shorter than the lifetime, so only a bucket's first
    write can start a run, and whether it does depends only on the last write
    of the key's previous non-empty bucket. The window that follows runs over
    a key's buckets, whose number is bounded by the time span divided by the
    lifetime, however many rows a hot key has.
    """
    ttl_us = ttl_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    value = F.lit(1).cast("bigint") if value_col is None else F.col(value_col)
    buckets = (
        events.select(*keys, t_us.alias("_t"), value.alias("_v"))
        .groupBy(*keys, F.floor(F.col("_t") / F.lit(ttl_us)).alias("_b"))
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_v").alias("_sum"))
    )
    in_order = Window.partitionBy(*keys).orderBy("_b")
    prev_b = F.lag("_b").over(in_order)
    prev_last = F.lag("_last").over(in_order)
    starts = prev_b.isNull() | (prev_b < F.col("_b") - 1) | (F.col("_first") - prev_last >= F.lit(ttl_us))
    flagged = buckets.withColumn("_starts", starts)
    last_start = F.max(F.when(F.col("_starts"), F.col("_b"))).over(Window.partitionBy(*keys))
    live = (
        flagged.withColumn("_last_start", last_start)
        .where(F.col("_b") >= F.col("_last_start"))
        .groupBy(*keys)
        .agg(F.sum("_sum").alias("count"), F.max("_last").alias("_last_us"))
    )
    return live.where(F.unix_micros(as_of) - F.col("_last_us") < F.lit(ttl_us)).select(
        *keys, "count", F.timestamp_micros("_last_us").alias("last_write")
    )


def first_and_last_writes(events: DataFrame, keys: list[str], time_col: str, name: str = "delta") -> DataFrame:
    """(*keys, ``time_col``, ``name``): rows counted per key, at two write times at most in each stretch of ``TTL_SECONDS``.

    ``events`` has the stretch of each row in ``stretch`` (see :func:`stretch_of`).
    No gap within a stretch is long enough to end a run, so its first and last
    write tell :func:`expiring_totals` as much as all of them.
    """
    counted = events.groupBy(*keys, "stretch").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_n"))

    def write(time: str, n: Column) -> Column:
        return F.struct(F.col(time).alias(time_col), n.cast("bigint").alias(name))

    both = F.array(write("_first", F.lit(1)), write("_last", F.col("_n") - 1))
    return counted.select(*keys, F.inline(F.when(F.col("_first") < F.col("_last"), both).otherwise(F.array(write("_last", F.col("_n"))))))


def stretch_of(time_col: str) -> Column:
    return F.floor(F.unix_seconds(time_col) / TTL_SECONDS)


def merged_runs(spans: DataFrame, keys: list[str], ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """(*keys, started_at, last_write, posts): spans of writes merged where less than ``ttl_seconds`` lie between them.

    A span is one write or a run merged before, in any order. As in
    :func:`expiring_totals`, spans that start in the same stretch of
    ``ttl_seconds`` are added up first, as nothing can part them.
    """
    start, last = F.unix_micros("started_at").alias("_from"), F.unix_micros("last_write").alias("_to")
    ttl = ttl_seconds * 1_000_000
    parts = spans.select(*keys, start, last, "posts").groupBy(*keys, F.floor(F.col("_from") / ttl).alias("_part"))
    parts = parts.agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("posts").alias("posts"))
    in_order = Window.partitionBy(*keys).orderBy("_part")
    reached = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_new", F.when(F.col("_from") - reached >= ttl, 1).otherwise(0))
    runs = parts.withColumn("_run", F.sum("_new").over(in_order)).groupBy(*keys, "_run")
    runs = runs.agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("posts").alias("posts"))
    return runs.select(*keys, F.timestamp_micros("_from").alias("started_at"), F.timestamp_micros("_to").alias("last_write"), "posts")


def ttl_totals(writes: DataFrame, as_of: Column, ttl_seconds: int = TTL_SECONDS,
               targets: tuple[str, ...] = ("word_edges", "places")) -> DataFrame:
    """Expiring totals of stored deltas: alive keys with the sum of their last run."""
    folded = fold_batches(writes.where(F.col("target").isin(*targets)))
    return expiring_totals(folded, TOTAL_KEY, "batch_ts", "delta", as_of, ttl_seconds)
