"""The daily digest of every tracked term: how much, when, where, and what is new in its posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.functions import timeparts as TP
from echotrack.operators import cooccur as C
from echotrack.operators import match as M
from echotrack.operators import rank as R
from echotrack.plans import inputs


def daily_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest of all tracked terms over the stored pre-cleaned posts."""
    return daily_digest(inputs.clean_posts(spark, data_dir), inputs.all_terms(spark, data_dir), inputs.stop_list(spark, data_dir))


def daily_digest(posts: DataFrame, terms: DataFrame, stop: DataFrame, k: int = 10) -> DataFrame:
    """One row per term and UTC day with matching posts: (word, day, posts, peak_hour, top_place, rising).

    ``peak_hour`` is the hour with most posts (the earliest of several),
    ``top_place`` the lower-cased place with most. ``rising`` holds the ``k``
    words whose posts rose most since the day before. Posts without a time are
    left out. Every part counts into small groups first, so a hot term is summed
    inside the tasks.
    """
    matched = M.match_terms(posts.where(F.col("ts").isNotNull()).select("ts", "text", "place"), terms)
    matched = matched.withColumn("day", TP.utc_day("ts"))
    count = F.count(F.lit(1)).alias("posts")

    hours = matched.groupBy("word", "day", TP.utc_hour("ts").alias("hour")).agg(count)
    busiest = F.max_by("hour", F.struct("posts", -F.unix_seconds("hour")))
    digest = hours.groupBy("word", "day").agg(F.sum("posts").alias("posts"), busiest.alias("peak_hour"))
    places = matched.groupBy("word", "day", F.lower("place").alias("place")).agg(count)
    places = places.groupBy("word", "day").agg(F.max_by("place", F.struct("posts", "place")).alias("top_place"))

    words = C.neighbour_pairs(matched, stop, extra_cols=("day",), include_self=False).groupBy("word", "day", "neighbour").agg(count)
    # Each count is added to its own day and taken from the next, so no day has to look up another.
    moved = words.select("word", "neighbour", F.explode(F.array(
        F.struct("day", "posts"), F.struct(F.date_add("day", 1).alias("day"), (-F.col("posts")).alias("posts")))).alias("on"))
    rise = moved.groupBy("word", "on.day", "neighbour").agg(F.sum("on.posts").alias("rise")).where("rise > 0")
    top = R.top_k(rise, ["word", "day"], k, count_col="rise", key_col="neighbour")
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.col("neighbour").alias("name"), "rise")))
    rising = top.groupBy("word", "day").agg(F.transform(ranked, lambda x: F.struct(x["name"].alias("name"), x["rise"].alias("rise"))).alias("rising"))

    out = digest.join(places, ["word", "day"]).join(rising, ["word", "day"], "left")
    none = F.array().cast("array<struct<name: string, rise: bigint>>")
    return out.select("word", "day", "posts", "peak_hour", "top_place", F.coalesce("rising", none).alias("rising"))
