"""What a keyword subset would hold, and what the tracker would count, for every term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.operators import match as M
from echotrack.operators.contain import containing
from echotrack.plans import inputs
from echotrack.sources import terms as TR


def term_coverage(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """(word, contained, matched, both) for every term: posts whose text contains it as typed, posts that
    match it by a search token, and posts that do both; 0 where there are none."""
    posts = posts.select("text")
    also_matches = F.arrays_overlap(T.distinct_tokens("text"), T.distinct_tokens("word"))
    inside = containing(posts, terms).select("word", also_matches.alias("both")).groupBy("word")
    inside = inside.agg(F.count("*").alias("contained"), F.count_if("both").alias("both"))
    matched = M.match_terms(posts, terms).groupBy("word").agg(F.count("*").alias("matched"))
    found = terms.join(inside, "word", "left").join(matched, "word", "left")
    return found.select("word", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contained", "matched", "both")))


def term_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage of all tracked and requested terms over the pre-cleaned posts, whenever they were registered."""
    terms = TR.term_times(inputs.tracked(spark, data_dir), inputs.requests(spark, data_dir)).select("word")
    return term_coverage(inputs.clean_posts(spark, data_dir), terms)
