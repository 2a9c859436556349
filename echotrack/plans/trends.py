"""How the connections of terms change over time, answered from stored hourly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.operators import summaries as S
from echotrack.plans import inputs
from echotrack.plans.matching import clean_matches
from echotrack.session import scratch_path


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by hour; those of hours stored before are replaced."""
    parts = summaries.repartition("hour").write.partitionBy("hour").mode("overwrite")
    parts.option("partitionOverwriteMode", "dynamic").parquet(path)


def stored_summaries(spark: SparkSession, path: str, first_hour: int | None = None, last_hour: int | None = None) -> DataFrame:
    """The stored summaries of a range of hours since 1970, both ends included; only their folders are read."""
    found = spark.read.schema(S.SUMMARY_SCHEMA).parquet(path)
    if first_hour is not None:
        found = found.where(F.col("hour") >= first_hour)
    return found if last_hour is None else found.where(F.col("hour") <= last_hour)


def rolling_connections(summaries: DataFrame, hours: int = 24, k: int = 10) -> DataFrame:
    """The top ``k`` words of every term over the ``hours`` before each full hour in whose window it has posts."""
    ends = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours))
    top = S.top_connections(summaries.withColumn("end", ends), ["end"], k)
    end = F.timestamp_seconds(F.col("end").cast("bigint") * 3600)
    return top.select(end.alias("window_end"), "word", "rank", "neighbour", F.col("count").cast("double").alias("count"), "posts")


def rolling_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the hourly summaries of the pre-cleaned posts and ranks each term's connections
    over the 24 hours before every full hour from them."""
    path = scratch_path(spark, "hourly-connections")
    store_summaries(S.summarise_hours(clean_matches(spark, data_dir, "ts"), inputs.stop_list(spark, data_dir)), path)
    return rolling_connections(stored_summaries(spark, path))
