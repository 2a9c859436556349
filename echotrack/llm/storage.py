"""Intermediate tables in the cluster's shared folder.

An operator that reads an intermediate result more than once writes it as
Parquet first: that cuts the lineage, survives lost executors and gives the
planner true sizes for its choice of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from echotrack.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint root and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
