"""Ranking within a term.

Ties never share a rank: rows are ordered by count descending, then key
descending in binary order, and numbered with ``row_number``. A ``rank <= k``
filter on top lets Spark plan a window group limit, which keeps only the top
rows of each group inside every task before the shuffle. A ranking of all rows
has no such limit, so ``numbered`` spreads each group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echotrack.session import checkpoint_root


def rank_within(df: DataFrame, group_cols: list[str], count_col: str = "count", key_col: str = "key",
                rank_col: str = "rank") -> DataFrame:
    """Number every row within its group: count descending, key descending."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(key_col).desc())
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, group_cols: list[str], k: int = 10, count_col: str = "count", key_col: str = "key",
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, with their rank."""
    return rank_within(df, group_cols, count_col, key_col, rank_col).where(F.col(rank_col) <= k)


def numbered(df: DataFrame, group_cols: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows within their group, without a group ever meeting in one task.

    The rows are sorted over all tasks by group and ``order``, so every task
    holds one stretch of the ranking. A row's number is its place in its task
    plus what the tasks before hold of its group; only these sums, one for each
    task and group, are ranked in a window. With no ``group_cols``, the whole
    table is one group. The order must be total, and checkpoints are written to
    the session's checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    place = F.monotonically_increasing_id()  # the task's number in the high bits, the row's in the low 33
    in_order = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(*group_cols, *order)
    stretches = in_order.select("*", place.alias("_place")).checkpoint().withColumn("_task", F.shiftright("_place", 33))
    sizes = stretches.groupBy("_task", *group_cols).agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", *group_cols, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    offsets = offsets.toDF("_of_task", *(f"_of_{c}" for c in group_cols), "_offset")
    same = F.col("_task") == F.col("_of_task")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return stretches.join(offsets, same).select(*df.columns, (F.col("_place") + F.col("_offset")).cast("int").alias(rank_col))
