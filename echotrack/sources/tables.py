"""Reading the stored tables of a deployment folder.

A deployment keeps one Parquet table per name in a folder: the archived post
feed, the pre-cleaned feed, term requests, the term registry, the stop-word
file and the log of count writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POST_FEED = "post_feed"
CLEAN_FEED = "clean_feed"
TERM_REQUESTS = "term_requests"
TRACKED_TERMS = "tracked_terms"
STOP_WORDS = "stop_words"
COUNT_WRITES = "count_writes"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Session setting: partitions over which feeds are spread before parsing. Worth
# setting where a feed is stored as fewer splits than there are cores.
FEED_PARTITIONS_CONF = "spark.echotrack.feedPartitions"


def spread_feed(df: DataFrame) -> DataFrame:
    """The feed dealt over as many partitions as the session asks for; unchanged where it asks for none."""
    partitions = df.sparkSession.conf.get(FEED_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


# Tables whose rows carry the heavy per-row work (JSON parsing, tokenizing).
FEEDS = (POST_FEED, CLEAN_FEED, COUNT_WRITES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes columns and pushes filters into the scan.

    Feeds are spread over partitions where the session asks for it.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_feed(df) if name in FEEDS else df
