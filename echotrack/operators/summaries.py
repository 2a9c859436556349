"""Hourly summaries of the words posted with each term, from which any range of hours can be answered.

A summary keeps the exact counts of the frequent words of one term and hour and
leaves out words in at most a share ``error`` of the posts. Added up over any
hours, a count is thus never too high, and too low by at most that share of all
posts. The most frequent words of an hour always stay, so terms with few
different words lose none. The size of a summary is bounded by the length of
posts divided by ``error``, however many posts the hour has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.operators import rank as R

ERROR = 0.005
SUMMARY_SCHEMA = "word STRING, posts BIGINT, connections ARRAY<STRUCT<neighbour: STRING, count: BIGINT>>, hour INT"


def summarise_hours(matches: DataFrame, stop: DataFrame, error: float = ERROR, k: int = 10) -> DataFrame:
    """One row per term and hour: (word, posts, connections, hour), hours counted from 1970.

    ``matches`` has word, text and ts. ``k`` is the number of words that every
    summary keeps, and the most that :func:`top_connections` can rank. Posts
    without a time are left out.
    """
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000).cast("int")
    # A null among the neighbours stands for the post itself, so that one pass counts both.
    found = F.concat(F.array(F.lit(None).cast("string")), T.distinct_lower_words("text"))
    pairs = matches.where(F.col("ts").isNotNull()).select("word", hour.alias("hour"), F.explode(found).alias("neighbour"))
    pairs = pairs.join(stop.select(F.col("word").alias("neighbour")), "neighbour", "left_anti")
    counts = pairs.groupBy("hour", "word", "neighbour").count()
    posts = counts.where("neighbour is null").select("hour", "word", F.col("count").alias("posts"))
    named = counts.where("neighbour is not null")
    frequent = named.join(posts, ["hour", "word"]).where(F.col("count") > error * F.col("posts"))
    columns = ["hour", "word", "neighbour", "count"]
    kept = frequent.select(columns).union(R.top_k(named, ["hour", "word"], k, key_col="neighbour").select(columns)).distinct()
    lists = kept.groupBy("hour", "word").agg(F.collect_list(F.struct("neighbour", "count")).alias("connections"))
    return posts.join(lists, ["hour", "word"], "left").select("word", "posts", "connections", "hour")


def top_connections(summaries: DataFrame, window: list[str], k: int = 10) -> DataFrame:
    """The top ``k`` words of every term in each ``window``: (*window, word, rank, neighbour, count, posts).

    ``window`` names the columns that tell apart the sets of hours to add up; with none, all summaries are one set.
    """
    keys = [*window, "word"]
    posts = summaries.groupBy(*keys).agg(F.sum("posts").alias("posts"))
    counts = summaries.select(*keys, F.inline("connections")).groupBy(*keys, "neighbour").agg(F.sum("count").alias("count"))
    return R.top_k(counts, keys, k, key_col="neighbour").join(posts, keys).select(*keys, "rank", "neighbour", "count", "posts")
