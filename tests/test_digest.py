"""The daily digest, the word network and the reset on a few hand-worked posts, made up for the tests."""

import datetime as dt
from echotrack.plans import digest, graph, inputs
from echotrack.streaming.store import VersionedTable
from tests.tables import T0, clean_message, registry_rows, stop_rows, write_tables

DAY = 24 * 3600 * 1000
NOON = 1772452800000  # 2026-03-02 12:00 UTC


def posts(*texts_places_times):
    return [(i, T0, clean_message(*post)) for i, post in enumerate(texts_places_times)]


def test_daily_digest(spark):
    feed = posts(("Rain wind the", "Oslo, NO", NOON), ("rain Wind", "oslo, no", NOON + 1), ("rain hail", "Rome, IT", NOON - 3_600_000),
                 ("rain storm", "Rome, IT", NOON - 3_600_000), ("rain wind hail", "Rome, IT", NOON + DAY), ("rain hail", "Bonn, DE", NOON + DAY),
                 ("snow", "Bonn, DE", NOON + DAY), ("rain", "Bonn, DE", None))
    folder = write_tables(spark, clean_feed=feed, tracked_terms=registry_rows("rain", "Snow", "never"), stop_words=stop_rows("the"))
    got = {(r.word, r.day.day): (r.posts, r.peak_hour.hour, r.top_place, [tuple(x) for x in r.rising]) for r in digest.daily_digest_job(spark, folder).collect()}
    assert got == {
        ("rain", 2): (4, 11, "rome, it", [("wind", 2), ("storm", 1), ("hail", 1)]),
        ("rain", 3): (2, 12, "rome, it", [("hail", 1)]),
        ("Snow", 3): (1, 12, "bonn, de", []),
    }


def test_word_network_registers_the_words_it_finds(spark, tmp_path):
    feed = posts(("rain wind", "Oslo, NO"), ("wind kite", "Oslo, NO"), ("wind kite", "Oslo, NO"))
    folder = write_tables(spark, clean_feed=feed, tracked_terms=registry_rows("rain"))
    registry = VersionedTable(spark, str(tmp_path / "registry"))
    registry.write(inputs.tracked(spark, folder).select("word", "degree", "parent", "registered_at"))
    now = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    network = graph.word_network(registry, inputs.clean_posts(spark, folder).select("text"), inputs.stop_list(spark, folder), now=now)
    rows = {(r.neighbour, r.second): (r.neighbour_count, r.second_count) for r in network.collect()}
    assert rows == {("rain", "rain"): (1, 1), ("rain", "wind"): (1, 1), ("wind", "wind"): (1, 3), ("wind", "kite"): (1, 2), ("wind", "rain"): (1, 1)}
    assert {(r.word, r.degree, r.parent) for r in registry.read().collect()} == {("rain", 1, None), ("wind", 2, "rain")}
