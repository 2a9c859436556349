"""Folding deltas, expiring totals and their laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

from echotrack.operators import totals as TO

# Naive times are read in the process time zone, which the tests pin to UTC.
BASE = dt.datetime(2026, 3, 2)
SCHEMA = "run_id STRING, batch_id BIGINT, batch_ts TIMESTAMP, target STRING, word STRING, key STRING, delta BIGINT"


def writes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_replayed_batch_counts_once(spark):
    rows = [
        ("r1", 0, at(0), "word_edges", "rain", "wind", 2),
        ("r1", 0, at(0), "word_edges", "rain", "wind", 2),
        ("r1", 1, at(5), "word_edges", "rain", "wind", 3),
        ("r2", 0, at(5), "word_edges", "rain", "wind", 1),
        ("r1", 1, at(5), "word_edges", "rain", None, 9),
    ]
    t = TO.totals(writes(spark, rows)).collect()
    assert [(r.key, r["count"], r.last_write) for r in t] == [("wind", 6, at(5))]


def test_totals_do_not_depend_on_batch_grouping(spark):
    a = [("r", i, at(5 * i), "places", "rain", "oslo", 1) for i in range(10)]
    b = [("r", 0, at(0), "places", "rain", "oslo", 10)]
    assert TO.totals(writes(spark, a)).first()["count"] == TO.totals(writes(spark, b)).first()["count"] == 10


def expiring_rows(spark, rows, as_of):
    df = writes(spark, rows)
    return {(r.word, r.key): (r["count"], r.last_write) for r in TO.ttl_totals(df, F.lit(as_of).cast("timestamp")).collect()}


def test_expiry_example(spark):
    rows = [("r", i, at(s), "word_edges", "rain", "wind", d) for i, (s, d) in enumerate([(0, 2), (1199, 3), (2399, 1), (3600, 4)])]
    assert expiring_rows(spark, rows, at(3600)) == {("rain", "wind"): (4, at(3600))}
    assert expiring_rows(spark, rows[:2], at(1199)) == {("rain", "wind"): (5, at(1199))}
    assert expiring_rows(spark, rows[:3], at(2399)) == {("rain", "wind"): (1, at(2399))}
    assert expiring_rows(spark, rows, at(4799)) == {("rain", "wind"): (4, at(3600))}
    assert expiring_rows(spark, rows, at(4800)) == {}
    assert TO.totals(writes(spark, rows)).first()["count"] == 10


def brute_force(rows, as_of, ttl=1200):
    per_key = {}
    for _, _, ts, _, word, key, delta in rows:
        per_key.setdefault((word, key), {}).setdefault(ts, 0)
        per_key[(word, key)][ts] += delta
    out = {}
    for k, times in per_key.items():
        run, last = 0, None
        for ts in sorted(times):
            if last is not None and (ts - last).total_seconds() >= ttl:
                run = 0
            run += times[ts]
            last = ts
        if (as_of - last).total_seconds() < ttl:
            out[k] = (run, last)
    return out


def test_expiry_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ["a", "b", "c", "d", "e"]:
        t = rng.randint(0, 3000)
        for i in range(rng.randint(1, 40)):
            t += rng.choice([1, 5, 600, 1199, 1200, 1201, 2400, 5000])
            rows.append(("r", i, at(t), "word_edges", "w", key, rng.randint(1, 4)))
    as_of = max(r[2] for r in rows)
    assert expiring_rows(spark, rows, as_of) == brute_force(rows, as_of)


def test_hourly_label(spark):
    rows = [("r", 0, at(3599), "places", "rain", "oslo", 1), ("r", 1, at(3600), "places", "rain", "oslo", 2)]
    got = sorted((r.hour_label, r["count"]) for r in TO.hourly_totals(writes(spark, rows)).collect())
    assert got == [("2026-03-02 00", 1), ("2026-03-02 01", 2)]


def test_snapshot_upserts_and_skips_compacted_batches(spark, tmp_path):
    from echotrack.streaming.store import TotalsSnapshot

    rows = [("r", i, at(5 * i), "word_edges", "rain", k, i + 1) for i in range(6) for k in ("wind", "storm")]
    rows += [("s", 0, at(1), "places", "rain", "oslo", 4), ("s", 0, at(1), "places", "rain", "oslo", 4)]
    everything = writes(spark, rows)
    expected = {(r.target, r.key): (r["count"], r.last_write) for r in TO.totals(everything).collect()}
    snap = TotalsSnapshot(spark, str(tmp_path / "snap"))
    # the first three batches, whole: a batch is the unit of compaction
    snap.compact(writes(spark, rows[:6]))
    assert {(r.target, r.key): (r["count"], r.last_write) for r in snap.totals(everything).collect()} == expected
    snap.compact(everything)
    snap.compact(everything)
    replayed = writes(spark, rows + rows[:3])
    assert {(r.target, r.key): (r["count"], r.last_write) for r in snap.totals(replayed).collect()} == expected
    assert {(r.target, r.key): (r["count"], r.last_write) for r in snap.totals().collect()} == expected


def test_snapshot_takes_split_batches_and_larger_replays(spark, tmp_path):
    from echotrack.streaming.store import TotalsSnapshot

    snap = TotalsSnapshot(spark, str(tmp_path / "snap"))
    snap.compact(writes(spark, [("r", 0, at(0), "places", "rain", "oslo", 1)]))
    snap.compact(writes(spark, [("r", 0, at(0), "word_edges", "rain", "wind", 2), ("r", 0, at(0), "places", "rain", "oslo", 3)]))
    assert {(r.target, r["count"]) for r in snap.totals().collect()} == {("places", 3), ("word_edges", 2)}
