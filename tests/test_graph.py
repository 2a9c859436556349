"""Graph operators against plain-Python versions on generated edge lists."""

import os
import random

import pytest

from echotrack.operators import graph as G
from echotrack.operators import rank as R
from echotrack.plans import graph
from echotrack.plans.expected_sql import TOP_CONNECTIONS_SQL
from tests.compare import duck


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"w{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)] + [("w500", "w500")]
    # a long chain, to need many rounds
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r.node: r.cluster for r in G.connected_components(df).collect()}
    assert got == union_find(edges)


def brute_expand(top, known, frontier, max_degree):
    known = set(known)
    out = {}
    for degree in range(2, max_degree + 1):
        cand = {}
        for w in frontier:
            for k in top.get(w, []):
                if k not in known:
                    cand[k] = min(cand.get(k, w), w)
        if not cand:
            break
        for k, p in cand.items():
            out[k] = (degree, p)
        known |= set(cand)
        frontier = sorted(cand)
    return out


def test_multi_hop_matches_brute_force(spark):
    rng = random.Random(11)
    words = [f"t{i:02d}" for i in range(60)]
    counts = [(w, rng.choice(words), rng.randint(1, 9)) for w in words for _ in range(6)]
    df = spark.createDataFrame(counts, "word STRING, key STRING, count BIGINT").groupBy("word", "key").sum("count")
    df = df.withColumnRenamed("sum(count)", "count")
    top_df = R.top_k(df, ["word"], 3).select("word", "key", "rank")
    top = {}
    for r in top_df.orderBy("word", "rank").collect():
        top.setdefault(r.word, []).append(r.key)
    seeds = ["t00", "t01", "t02"]
    known = spark.createDataFrame([(s,) for s in seeds], "word STRING")
    got = {r.word: (r.degree, r.parent) for r in G.expand(top_df, known, known, 4).collect()}
    assert got == brute_expand(top, seeds, seeds, 4)


def test_mutual_pairs(spark):
    top = spark.createDataFrame(
        [("a", "b", 3, 1), ("b", "a", 2, 1), ("a", "c", 1, 2), ("c", "d", 1, 1)],
        "word STRING, key STRING, count BIGINT, rank INT",
    )
    assert [tuple(r) for r in G.mutual_pairs(top).collect()] == [("a", "b", 3, 2)]


def test_report_keeps_terms_without_counts(spark):
    top_edges = spark.createDataFrame([("rain", "wind", 2, 1), ("rain", "storm", 1, 2), ("wind", "rain", 4, 1)],
                                      "word STRING, key STRING, count BIGINT, rank INT")
    top_places = spark.createDataFrame([("rain", "oslo, no", 2, 1)], "word STRING, key STRING, count BIGINT, rank INT")
    terms = spark.createDataFrame([("rain",), ("quiet",)], "word STRING")
    rows = {r.word: r for r in G.report(terms, top_places, top_edges).collect()}
    rain = rows["rain"]
    assert [(p.name, p.y, p.drilldown) for p in rain.places] == [("oslo, no", 2, "null")]
    assert [(c.name, c.y, c.drilldown) for c in rain.connections] == [("wind", 2, "wind"), ("storm", 1, "storm")]
    assert [(d.name, d.id, [(x.name, x.y) for x in d.data]) for d in rain.drilldowns] == [
        ("wind", "wind", [("rain", 4)]), ("storm", "storm", [])]
    quiet = rows["quiet"]
    assert quiet.places == [] and quiet.connections == [] and quiet.drilldowns == []


def test_multi_hop_on_stored_totals(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        con = duck(data_dir)
        top = {}
        for word, key, _, rank in sorted(con.sql(TOP_CONNECTIONS_SQL).fetchall(), key=lambda r: (r[0], r[3])):
            top.setdefault(word, []).append(key)
        known = sorted({r[0] for r in con.sql("SELECT DISTINCT word FROM tracked_terms WHERE word IS NOT NULL").fetchall()})
        expected = brute_expand(top, known, known, 4)
        got = {r.word: (r.degree, r.parent) for r in graph.expand_multi_hop(spark, data_dir).collect()}
        if not expected:
            pytest.fail("expansion found nothing to add")
        assert got == expected
