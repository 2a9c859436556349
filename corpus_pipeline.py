"""Corpus pipeline: from raw documents to a mix ready for training.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, and returns a DataFrame. ``run`` applies all of them to the
stored documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from echotrack.llm import decontaminate, exact, mixing, queries, setjoin, toxicity
from echotrack.llm.storage import saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = queries.toxicity_model(docs, queries.read(spark, data_dir, "labels"))
    return docs.where(toxicity.scorer(model)("text")["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact.keep_one(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of documents linked by a shingle similarity of 0.8 or more."""
    return setjoin.keep_one(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix of the sources, each document whole and once per repetition."""
    return mixing.repeated_rows(queries.weighted_mix(docs, whole_texts=True))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
