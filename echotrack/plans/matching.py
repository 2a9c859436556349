"""Jobs about which posts match which tracked terms, over the pre-cleaned feed.

Every job here matches the whole feed against the whole registry with the
token join of :mod:`echotrack.operators.match`; registration time is ignored
(a backfill) unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echotrack.functions import timeparts as TP
from echotrack.operators import match as M
from echotrack.plans import inputs
from echotrack.sources import feeds as FD
from echotrack.sources import terms as TR


def clean_matches(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """(post, term) matches of the pre-cleaned feed, with the chosen post columns."""
    fields = FD.CLEAN_FIELDS if "hashtags" in cols else FD.CLEAN_POST_FIELDS
    posts = inputs.clean_posts(spark, data_dir, fields).select("text", *cols)
    return M.match_terms(posts, inputs.all_terms(spark, data_dir))


def term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse search: every (post, term) pair where the post contains the term."""
    return clean_matches(spark, data_dir, "msg_id").select("msg_id", "word")


def matching_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching at least one term, with the number of terms each matches."""
    m = clean_matches(spark, data_dir, "msg_id")
    return m.groupBy("msg_id").agg(F.count(F.lit(1)).cast("int").alias("terms"))


def term_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching posts per term, 0 for terms that match nothing.

    No co-occurrence count of a term can exceed this number.
    """
    counts = clean_matches(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    return (
        inputs.all_terms(spark, data_dir)
        .join(counts, "word", "left")
        .select("word", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )


def matches_since_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches as a running stream sees them: only posts that arrive at or after
    the term's earliest registration."""
    posts = inputs.clean_posts(spark, data_dir).select("msg_id", "received_at", "text")
    registry = TR.term_times(inputs.tracked(spark, data_dir))
    return M.matches_since(M.match_terms(posts, registry)).select("msg_id", "word")


def term_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching both terms of each pair of distinct terms (word_a < word_b).

    Each post's matched terms (bounded by its tokens) are gathered once, and
    the pairs of that short list are counted with partial aggregation.
    """
    m = clean_matches(spark, data_dir, "msg_id")
    per_post = m.groupBy("msg_id").agg(F.array_sort(F.collect_list("word")).alias("ws"))
    pairs = per_post.where(F.size("ws") > 1).select(
        F.explode(
            F.flatten(
                F.transform(
                    "ws",
                    lambda a, i: F.transform(
                        F.slice("ws", i + 2, F.size("ws")), lambda b: F.struct(a.alias("word_a"), b.alias("word_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def term_daily_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching posts per term and UTC day of posting; posts without a time are left out."""
    m = clean_matches(spark, data_dir, "ts").where(F.col("ts").isNotNull())
    return m.groupBy("word", TP.utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def place_top_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k terms most often posted from each place (ties by word, ascending)."""
    m = clean_matches(spark, data_dir, "place").select("word", F.lower("place").alias("place"))
    counts = m.groupBy("place", "word").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("place").orderBy(F.col("posts").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("place", "word", "posts", "rank")


DAY_MICROS = 24 * 3600 * 1_000_000


def term_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term and UTC hour of posting: matching posts, the same hour a day
    earlier, and their ratio, to flag terms that surge.

    ``previous`` is 0 when the term had no posts that hour the day before, and
    ``ratio`` is then null. Posts without a time are left out.
    """
    m = clean_matches(spark, data_dir, "ts").where(F.col("ts").isNotNull())
    hourly = m.groupBy("word", TP.utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("posts"))
    day_before = hourly.select(
        "word", F.timestamp_micros(F.unix_micros("hour") + DAY_MICROS).alias("hour"), F.col("posts").alias("previous")
    )
    joined = hourly.join(day_before, ["word", "hour"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)))
    ratio = F.when(F.col("previous") > 0, F.col("posts") / F.col("previous"))
    return joined.select("word", "hour", "posts", F.col("previous").cast("bigint").alias("previous"), ratio.alias("ratio"))


def user_top_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each user of the raw feed, the k tracked terms they post about most.

    Posts are raw messages with text and a user id, repeated rows counted.
    Terms are ranked by matching posts, descending, ties by word ascending.
    A user's list is cut after aggregation, so it holds at most one row per
    term, and the limit is applied inside each task before the shuffle.
    """
    from echotrack.plans.sketches import user_matches

    counts = user_matches(spark, data_dir).groupBy(F.col("user_id_str").alias("user_id"), "word").agg(
        F.count(F.lit(1)).alias("posts")
    )
    w = Window.partitionBy("user_id").orderBy(F.col("posts").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
