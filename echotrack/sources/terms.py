"""The term registry, term requests and the stop-word list.

The registry is a set keyed on the term exactly as typed (``Storm`` and
``storm`` are two terms); the earliest registration of a word wins. Requests
are free text split on whitespace. All of it is computed with grouped
aggregates, so a registry of any size stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.functions import text as T

REGISTRY_COLUMNS = ["word", "degree", "parent", "registered_at"]


def distinct_terms(tracked: DataFrame) -> DataFrame:
    """One row per registered word: the set of terms to match."""
    return tracked.select("word").where(F.col("word").isNotNull()).distinct()


def earliest_registration(tracked: DataFrame) -> DataFrame:
    """Each word with degree, parent and registered_at of its earliest row.

    Ties at the same time go to the smallest query_id.
    """
    first = F.min(F.struct("registered_at", "query_id", "degree", "parent")).alias("f")
    return (
        tracked.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(first)
        .select("word", F.col("f.degree").alias("degree"), F.col("f.parent").alias("parent"), F.col("f.registered_at").alias("registered_at"))
    )


def user_terms(tracked: DataFrame) -> DataFrame:
    """Words whose earliest registration has degree 1."""
    return earliest_registration(tracked).where(F.col("degree") == 1).select("word")


def request_terms(requests: DataFrame) -> DataFrame:
    """Terms of each request: its value split on whitespace, case and punctuation kept.

    Blank requests give no rows.
    """
    return requests.select("*", F.explode(T.words("value")).alias("word")).drop("value")


def term_times(tracked: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Every distinct term with the time it became tracked: its earliest
    registration or request."""
    times = tracked.where(F.col("word").isNotNull()).select("word", F.col("registered_at").alias("t"))
    if requests is not None:
        times = times.unionByName(request_terms(requests).select("word", F.col("requested_at").alias("t")))
    return times.groupBy("word").agg(F.min("t").alias("registered_at"))


def merge_requests(tracked: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert requested terms into the registry, one row per distinct word.

    A word takes its earliest source; at equal times a stored row beats a
    request, then the smallest query_id or req_id wins. Requests typed in the
    form register degree-1 terms, expansion requests degree-2 terms.
    ``tracked`` may be the stored table (with query_id) or a registry version.
    """
    qid = F.col("query_id") if "query_id" in tracked.columns else F.lit(None).cast("string")
    stored = tracked.where(F.col("word").isNotNull()).select(
        "word",
        F.col("registered_at").alias("t"),
        F.lit(0).alias("src"),
        qid.alias("qid"),
        F.lit(None).cast("bigint").alias("rid"),
        F.col("degree").cast("int").alias("degree"),
        F.col("parent"),
    )
    asked = request_terms(requests).select(
        "word",
        F.col("requested_at").alias("t"),
        F.lit(1).alias("src"),
        F.lit(None).cast("string").alias("qid"),
        F.col("req_id").alias("rid"),
        F.when(F.col("origin") == "expansion", 2).otherwise(1).cast("int").alias("degree"),
        F.lit(None).cast("string").alias("parent"),
    )
    first = F.min(F.struct("t", "src", "qid", "rid", "degree", "parent")).alias("f")
    return (
        stored.unionByName(asked)
        .groupBy("word")
        .agg(first)
        .select("word", F.col("f.degree").alias("degree"), F.col("f.parent").alias("parent"), F.col("f.t").alias("registered_at"))
    )


def stop_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Stop-word lines trimmed of spaces, tabs, CR and LF; empty lines dropped.

    Comment lines are not special, so '#' and '# ...' load as words.
    """
    w = T.trim_line(column)
    return lines.select(w.alias("word")).where(F.col("word").isNotNull() & (F.length("word") > 0)).distinct()
