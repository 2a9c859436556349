"""Registering terms and expanding the registry are safe to rerun."""

import datetime as dt
import tempfile

from echotrack.operators import totals as TO
from echotrack.plans import graph, registry
from echotrack.plans.stored import WORD_EDGES, ranked_top
from echotrack.sources import terms as TR
from echotrack.streaming.store import VersionedTable
from tests.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 12)


def tracked(spark):
    rows = [("q2", "rain", 1, None, T0), ("q1", "rain", 2, "x", T0), ("q3", "Storm", 1, None, T0 + dt.timedelta(hours=1))]
    return spark.createDataFrame(rows, SCHEMAS["tracked_terms"])


def requests(spark):
    rows = [
        (1, T0 + dt.timedelta(hours=2), "form", " storm\tStorm  "),
        (2, T0 - dt.timedelta(hours=1), "expansion", "rain wind"),
        (3, T0 + dt.timedelta(hours=3), "form", "   "),
        (4, T0 + dt.timedelta(hours=1), "form", "Storm"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["term_requests"])


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_registration_upserts_and_reruns_unchanged(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="echotrack-reg-"))
    first = snapshot(registry.register_terms(table, tracked(spark), requests(spark)))
    assert first == sorted([
        ("Storm", 1, None, T0 + dt.timedelta(hours=1)),
        ("rain", 2, None, T0 - dt.timedelta(hours=1)),
        ("storm", 1, None, T0 + dt.timedelta(hours=2)),
        ("wind", 2, None, T0 - dt.timedelta(hours=1)),
    ])
    again = snapshot(registry.register_terms(table, tracked(spark), requests(spark)))
    assert again == first


def test_earliest_row_wins_ties_by_query_id(spark):
    reg = {r.word: r for r in TR.earliest_registration(tracked(spark)).collect()}
    assert reg["rain"].degree == 2 and reg["rain"].parent == "x"


def test_expansion_rerun_adds_nothing(spark):
    writes = spark.createDataFrame(
        [("r", 0, T0, WORD_EDGES, "rain", "wind", 3), ("r", 0, T0, WORD_EDGES, "rain", "Storm", 2),
         ("r", 0, T0, WORD_EDGES, "Storm", "hail", 1)],
        SCHEMAS["count_writes"],
    )
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="echotrack-reg-"))
    table.write(TR.earliest_registration(tracked(spark)).select(*TR.REGISTRY_COLUMNS))
    top = ranked_top(writes, WORD_EDGES, 10).select("word", "key")
    topic = tempfile.mkdtemp(prefix="echotrack-topic-") + "/terms"
    added = snapshot(graph.expand_and_register(table, top, T0, topic))
    # rain is degree 2 by its earliest row, so only Storm's connections are expanded
    assert added == [("hail", 2, "Storm")]
    assert sorted(r.value for r in spark.read.text(topic).collect()) == ["hail"]
    assert snapshot(graph.expand_and_register(table, top, T0, topic)) == []
    assert "hail" in {r.word for r in table.read().collect()}
    assert TO.totals(writes).count() == 3
