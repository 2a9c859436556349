"""The worked example: five posts, three terms, two stop words."""

import datetime as dt

import pytest

from echotrack.operators import cooccur as C
from echotrack.operators import match as M
from echotrack.operators import rank as R
from echotrack.plans import ingest, matching
from echotrack.sources import feeds as FD
from tests.tables import T0, clean_message, raw_message, registry_rows, stop_rows, write_tables

POSTS = [
    ("Rain rain and wind #Wet #wet", "Oslo", "NO"),
    ("the storm brings rain, wind", "Oslo", "NO"),
    ("rainy day", "Lima", "PE"),
    ("#storm wind", "Lima", "PE"),
    ("hail and snow", "Lima", "PE"),
]


@pytest.fixture(scope="module")
def folder(spark):
    clean = [(i + 1, T0 + dt.timedelta(minutes=i), clean_message(t, f"{n}, {c}")) for i, (t, n, c) in enumerate(POSTS)]
    raw = [
        (i + 1, "posts_live", 0, T0 + dt.timedelta(minutes=i), "archive/posts_live/2026-03-02/a", raw_message(t, n, c))
        for i, (t, n, c) in enumerate(POSTS)
    ]
    return write_tables(
        spark,
        clean_feed=clean,
        post_feed=raw,
        tracked_terms=registry_rows("rain", "Storm", "hail-snow"),
        stop_words=stop_rows("and", "the"),
    )


def as_dict(df, *key):
    return {tuple(r[k] for k in key): r["count"] for r in df.collect()}


def test_matches(spark, folder):
    got = sorted((r.msg_id, r.word) for r in matching.term_matches(spark, folder).collect())
    assert got == [(1, "rain"), (2, "Storm"), (2, "rain"), (4, "Storm"), (5, "hail-snow")]


def test_drilldown_after_backfill(spark, folder):
    posts = FD.clean_posts(spark.read.parquet(folder + "/clean_feed.parquet"))
    wind = spark.createDataFrame([("wind",)], "word STRING")
    stop = spark.createDataFrame([("and",), ("the",)], "word STRING")
    counts = C.count_pairs(C.neighbour_pairs(M.match_terms(posts.select("text"), wind), stop), "word", "neighbour")
    top3 = [(r.neighbour, r["count"]) for r in R.top_k(counts, ["word"], 3, key_col="neighbour").orderBy("rank").collect()]
    assert top3 == [("wind", 3), ("storm", 1), ("rain,", 1)]


def test_substring_subset(spark, folder):
    got = sorted(r.msg_id for r in ingest.keyword_subset(spark.read.parquet(folder + "/clean_feed.parquet"), ["rain"]).collect())
    assert got == [1, 2, 3]


def test_without_self_pairs(spark, folder):
    posts = FD.clean_posts(spark.read.parquet(folder + "/clean_feed.parquet"))
    terms = spark.createDataFrame([("rain",)], "word STRING")
    pairs = C.neighbour_pairs(M.match_terms(posts.select("text"), terms), None, include_self=False)
    got = {r.neighbour for r in pairs.collect()}
    assert "rain" not in got and "rain," in got
