"""Substring search, boxes around points and hourly summaries, each against a plain loop over small made-up rows."""

import datetime as dt
import random
from collections import Counter

from echotrack.operators import summaries as S
from echotrack.operators.boxes import smallest_boxes
from echotrack.operators.contain import containing
from echotrack.plans import ingest, places, trends
from echotrack.sources import feeds as FD
from tests.tables import SCHEMAS, raw_message

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_containing_equals_a_loop_over_thousands_of_strings(spark):
    draw = random.Random(5)
    letters = "abAé😀. \n"
    terms = sorted({"".join(draw.choices(letters, k=draw.randint(0, 7))) for _ in range(3000)} | {"", "?", "never there"})
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(60)] + ["", None, "aaaa"]
    posts = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    got = containing(posts, spark.createDataFrame([(t,) for t in terms], "word STRING"))
    expected = sorted((i, t) for i, text in enumerate(texts) if text is not None for t in terms if t in text)
    assert sorted((r.id, r.word) for r in got.collect()) == expected


def test_containing_without_terms(spark):
    posts = spark.createDataFrame([("rain",)], "text STRING")
    assert containing(posts, spark.createDataFrame([], "word STRING")).count() == 0


def test_smallest_boxes_equal_a_loop(spark):
    draw = random.Random(6)
    boxes = [(-180.0, -90.0, 180.0, 90.0, "world"), (170.0, -20.0, -170.0, 0.0, "across"), (5.0, 5.0, 5.0, 5.0, "point"), (2.0, 2.0, 4.0, 4.0, "b"),
             (2.0, 2.0, 4.0, 4.0, "a")]
    for i in range(300):
        west, south, side = draw.uniform(-180, 170), draw.uniform(-90, 80), 2 ** draw.uniform(-9, 3)
        boxes.append((west, south, west + side * draw.random(), south + side, f"box{i}"))
    points = [(180.0, -5.0), (-180.0, -5.0), (170.0, 0.0), (5.0, 5.0), (4.0, 4.0), (0.0, 91.0)]
    points += [(b[0], b[1]) for b in boxes[5:50]] + [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(300)]

    def holds(b, lon, lat):
        return b[1] <= lat <= b[3] and (b[0] <= lon <= b[2] if b[0] <= b[2] else lon >= b[0] or lon <= b[2])

    expected = {}
    for p in points:
        if found := [((b[2] - b[0] if b[0] <= b[2] else b[2] + 360 - b[0]) * (b[3] - b[1]), b[4]) for b in boxes if holds(b, *p)]:
            expected[p] = min(found)[1]
    schema = "west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE, label STRING"
    got = smallest_boxes(spark.createDataFrame(points * 2, "lon DOUBLE, lat DOUBLE"), spark.createDataFrame(boxes * 2, schema)).collect()
    assert {(r.lon, r.lat): r.label for r in got} == expected and len(got) == len(expected)


def test_recovered_posts_can_be_cleaned(spark):
    ring = [[10.0, 59.0], [11.0, 59.0], [11.0, 60.0], [10.0, 60.0]]
    oslo = {"name": "Ósló", "country_code": "NO", "bounding_box": {"type": "Polygon", "coordinates": [ring]}}
    values = [raw_message("boxed", None, None, place=oslo), raw_message("#Rain here", None, None, coordinates={"coordinates": [10.5, 59.5]}),
              raw_message("far away", None, None, coordinates={"coordinates": [50.5, 59.5]}), raw_message("nowhere", None, None)]
    feed = spark.createDataFrame([(i, "posts_live", 0, T0, "a", v) for i, v in enumerate(values)], SCHEMAS["post_feed"])
    found = places.recovered_posts(FD.parse_raw(feed, (*ingest.CLEANING_FIELDS, "coordinates")))
    assert {r.msg_id: r.place for r in found.collect()} == {1: "sl, NO", 2: None}
    cleaned = {r.msg_id: (r.reason, r.place, r.hashtags) for r in ingest.classify_raw(found.drop("place")).collect()}
    assert cleaned == {1: ("kept", "sl, NO", ["Rain"]), 2: ("missing_place", None, None)}


def summaries_of(spark, rows, **options):
    matches = spark.createDataFrame([("rain", T0 + dt.timedelta(hours=h), text) for h, text in rows], "word STRING, ts TIMESTAMP, text STRING")
    return S.summarise_hours(matches, spark.createDataFrame([("the",)], "word STRING"), **options)


def test_summaries_keep_any_range_within_the_error(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    rows = [(h, " ".join(draw.choices(words, weights=range(1, 61), k=5)) + " the The") for h in range(6) for _ in range(200)]
    got = S.top_connections(summaries_of(spark, rows, error=0.1).where("hour % 24 between 13 and 16"), [], k=10).collect()
    within = [text for h, text in rows if 1 <= h <= 4]
    exact = Counter(w for text in within for w in set(text.lower().split()) - {"the"})
    assert len(got) == 10 and {r.posts for r in got} == {len(within)}
    assert all(exact[r.neighbour] - 0.1 * r.posts <= r["count"] <= exact[r.neighbour] for r in got)
    unlisted = max(n for w, n in exact.items() if w not in {r.neighbour for r in got})
    assert unlisted <= min(exact[r.neighbour] for r in got) + 0.1 * len(within)


def test_rolling_windows_from_stored_summaries(spark, tmp_path):
    path = str(tmp_path / "hours")
    trends.store_summaries(summaries_of(spark, [(0, "Rain wind"), (0, "rain hail"), (2, "the")]), path)
    trends.store_summaries(summaries_of(spark, [(1, "rain hail")]), path)  # a later hour leaves the stored ones
    trends.store_summaries(summaries_of(spark, [(1, "rain hail")]), path)  # and storing it again changes nothing
    stored = trends.stored_summaries(spark, path)
    got = {(r.window_end.hour, r.rank): (r.neighbour, r["count"], r.posts) for r in trends.rolling_connections(stored, hours=2).collect()}
    assert got == {(13, 1): ("rain", 2, 2), (13, 2): ("wind", 1, 2), (13, 3): ("hail", 1, 2), (14, 1): ("rain", 3, 3), (14, 2): ("hail", 2, 3),
                   (14, 3): ("wind", 1, 3), (15, 1): ("rain", 1, 2), (15, 2): ("hail", 1, 2)}
    first = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    one_hour = trends.stored_summaries(spark, path, first + 1, first + 1)
    assert [r.posts for r in one_hour.collect()] == [1]
    assert "PartitionFilters: [isnotnull(hour" in one_hour._jdf.queryExecution().toString()
