"""Streaming jobs: stream equals batch, restarts and replays change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from echotrack.operators import cooccur as C
from echotrack.operators import match as M
from echotrack.operators import totals as TO
from echotrack.sources import feeds as FD
from echotrack.sources import terms as TR
from tests.tables import clean_message, raw_message

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
TEXTS = ["rain and wind", "the storm brings rain, wind", "rainy day", "#storm wind #Wind", "hail and snow",
         "Rain again #wet", "storm rain hail", "wind only"]


def clean_rows(start):
    return [(start + i, T0 + dt.timedelta(minutes=10 * (start + i)), clean_message(t, "Oslo, NO", 1772452800000))
            for i, t in enumerate(TEXTS)]


def raw_rows(start):
    return [(start + i, "posts_live", 0, T0 + dt.timedelta(minutes=10 * (start + i)), "a", raw_message(t, "São", "BR"))
            for i, t in enumerate(TEXTS)]


def batch_word_totals(spark, posts, tracked, requests, stop):
    registry = TR.term_times(tracked, requests)
    m = M.matches_since(M.match_terms(FD.clean_posts(posts).select("received_at", "text"), registry))
    return C.count_pairs(C.neighbour_pairs(m, stop), "word", "neighbour")


def as_map(df, key):
    return {(r.word, r[key]): r["count"] for r in df.collect()}


def test_first_and_last_writes_expire_like_all_writes(spark):
    seconds = [0, 5, 600, 1195, 1200, 2399, 3600, 3605, 4790, 5990, 5995]
    rows = [(key, T0 + dt.timedelta(seconds=s)) for key, step in (("a", 1), ("b", 2), ("c", 3)) for s in seconds[::step]]
    writes = spark.createDataFrame(rows, "key STRING, write_ts TIMESTAMP")
    kept = TO.first_and_last_writes(writes.withColumn("stretch", TO.stretch_of("write_ts")), ["key"], "write_ts")
    as_of = F.lit(T0 + dt.timedelta(seconds=6000))
    alive = [sorted(map(tuple, TO.expiring_totals(w, ["key"], "write_ts", value, as_of).collect())) for w, value in ((writes, None), (kept, "delta"))]
    assert alive[0] == alive[1] and len(alive[0]) > 1
    assert kept.count() < writes.count() and kept.agg(F.sum("delta")).first()[0] == len(rows)
