"""Approximate jobs for archive scale, and matching with a search engine's analyzer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.functions.analyzer import analyzer_tokens
from echotrack.operators import cooccur as C
from echotrack.operators import match as M
from echotrack.operators import sketch as S
from echotrack.plans import inputs
from echotrack.plans.matching import clean_matches

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.02


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lower-cased places per term among its matching posts."""
    m = clean_matches(spark, data_dir, "place").select("word", F.lower("place").alias("place"))
    return S.approx_distinct(m, "word", "place", "places", DISTINCT_RSD)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per term among matching raw posts."""
    return S.approx_distinct(user_matches(spark, data_dir), "word", "user_id_str", "users", DISTINCT_RSD)


def approx_top_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter neighbours per term: every neighbour in 2% of the term's
    posts, counts at most 0.5% of its posts too high."""
    m = clean_matches(spark, data_dir)
    posts = m.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    pairs = C.neighbour_pairs(m, inputs.stop_list(spark, data_dir))
    return S.heavy_hitters(pairs, posts)


def analyzer_exact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post, term) matches with both sides cut by Unicode word boundaries, as a
    standard search analyzer does, instead of the token pattern."""
    posts = inputs.clean_posts(spark, data_dir).select("msg_id", "text")
    return M.match_terms(posts, inputs.all_terms(spark, data_dir), tokenizer=analyzer_tokens).select("msg_id", "word")


def user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, term) matches of raw posts that have text and a user id, repeats kept."""
    parsed = inputs.parsed_raw(spark, data_dir, ("text", "user")).where(
        F.col("is_object") & F.col("text").isNotNull() & F.col("user_id_str").isNotNull()
    )
    return M.match_terms(parsed.select("text", "user_id_str"), inputs.all_terms(spark, data_dir))
