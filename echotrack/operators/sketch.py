"""Bounded-memory summaries: heavy hitters per term and distinct counts.

Heavy hitters use mergeable Misra-Gries summaries. With ``k`` counters, a
summary of ``n`` items underestimates any item's count by at most
``n / (k + 1)``, and summaries of disjoint parts merge by adding counters and
pruning back to ``k`` (subtract the (k+1)-th largest counter, drop the ones
that fall to zero) without losing that bound. Each task summarises its own
rows in pandas, Arrow batch by Arrow batch; only the summaries, at most
``k`` rows per term and task, are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



# Python workers get these functions by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _prune(summary: pd.DataFrame) -> pd.DataFrame:
    """Cut each term's counters back to its budget ``k`` (Misra-Gries merge step)."""
    summary = summary.sort_values(["word", "c"], ascending=[True, False], kind="mergesort")
    pos = summary.groupby("word", sort=False).cumcount()
    cut = summary["c"].where(pos == summary["k"]).groupby(summary["word"], sort=False).transform("max").fillna(0)
    summary = summary.assign(c=summary["c"] - cut)
    return summary[summary["c"] > 0]


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    summary = pd.DataFrame({"word": pd.Series(dtype=object), "neighbour": pd.Series(dtype=object),
                            "c": pd.Series(dtype="int64"), "k": pd.Series(dtype="int64")})
    for pdf in batches:
        if pdf.empty:
            continue
        counts = pdf.groupby(["word", "neighbour"], sort=False).agg(c=("k", "size"), k=("k", "first")).reset_index()
        merged = pd.concat([summary, counts], ignore_index=True)
        merged = merged.groupby(["word", "neighbour"], sort=False).agg(c=("c", "sum"), k=("k", "first")).reset_index()
        summary = _prune(merged)
    yield summary


def heavy_hitters(pairs: DataFrame, posts: DataFrame, share: float = 0.02, tolerance: float = 0.005) -> DataFrame:
    """Frequent neighbours per term with bounded error.

    ``pairs`` holds one (word, neighbour) row per post and neighbour;
    ``posts`` holds word and posts, the number N of matching posts of the term. Every
    neighbour in at least ``share * N`` posts is returned, none in fewer than
    ``(share - 2 * tolerance) * N``, and each count lies in
    ``[true count, true count + tolerance * N]``.

    A term's counter budget is ``k = ceil(n / (tolerance * N))`` for its
    ``n`` pairs, so the summary error ``n / (k + 1)`` stays under
    ``tolerance * N`` however many words its posts carry.
    """
    sizes = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("pairs")).join(posts, "word")
    budget = sizes.select(
        "word", "pairs", "posts", F.ceil(F.col("pairs") / (F.lit(tolerance) * F.col("posts"))).cast("bigint").alias("k")
    )
    with_budget = pairs.join(budget.select("word", "k"), "word")
    local = with_budget.select("word", "neighbour", "k").mapInPandas(
        _summarize, "word STRING, neighbour STRING, c BIGINT, k BIGINT"
    )
    merged = local.groupBy("word", "neighbour").agg(F.sum("c").alias("c"), F.first("k").alias("k"))
    order = Window.partitionBy("word").orderBy(F.col("c").desc(), F.col("neighbour"))
    ranked = merged.withColumn("_pos", F.row_number().over(order) - 1)
    cut = F.coalesce(F.max(F.when(F.col("_pos") == F.col("k"), F.col("c"))).over(Window.partitionBy("word")), F.lit(0))
    pruned = ranked.withColumn("c", F.col("c") - cut).where(F.col("c") > 0)
    est = pruned.join(budget.select("word", "pairs", "posts"), "word").withColumn(
        "slack", F.col("pairs") / (F.col("k") + F.lit(1))
    )
    keep = F.col("c") >= (F.lit(share - tolerance) * F.col("posts"))
    return est.where(keep).select("word", "neighbour", (F.col("c") + F.col("slack")).cast("double").alias("count"))


def approx_distinct(df: DataFrame, group_col: str, value_col: str, name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative error ``rsd``)."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("double").alias(name))

