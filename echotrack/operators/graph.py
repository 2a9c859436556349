"""Graph operators over the top-k connection lists.

An edge list here is ``word -> key`` limited to each word's top k, so every
node has at most k out-edges. Iterative operators cut their lineage each
round with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor recomputes one round instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.session import checkpoint_root

SERIES_TYPE = "array<struct<name:string,y:bigint,drilldown:string>>"
POINTS_TYPE = "array<struct<name:string,y:bigint>>"
DRILLDOWN_TYPE = "array<struct<name:string,id:string,data:array<struct<name:string,y:bigint>>>>"


def two_hop(terms: DataFrame, top: DataFrame) -> DataFrame:
    """For each term's top connection n, n's own top connections.

    ``top`` has word, key, count, rank. A connection without connections of
    its own gives one row with the second-hop columns null.
    """
    first = top.join(terms.select("word"), "word").select(
        "word", F.col("key").alias("neighbour"), F.col("rank").alias("neighbour_rank")
    )
    second = top.select(
        F.col("word").alias("neighbour"),
        F.col("key").alias("second"),
        F.col("count").alias("second_count"),
        F.col("rank").alias("second_rank"),
    )
    return first.join(second, "neighbour", "left").select(
        "word", "neighbour", "neighbour_rank", "second", "second_count", "second_rank"
    )


def expand(top: DataFrame, known: DataFrame, frontier: DataFrame, max_degree: int, first_degree: int = 2) -> DataFrame:
    """Breadth-first expansion over top connections.

    Round d takes every frontier word's top keys, drops keys already known,
    and adds the rest with degree d and parent = the smallest frontier word
    that yielded the key. The new words are the next frontier; it stops early
    when a frontier is empty. Returns word, degree, parent of all added words.
    """
    checkpoint_root(top.sparkSession)
    added = None
    known = known.select("word")
    for degree in range(first_degree, max_degree + 1):
        candidates = frontier.select("word").join(top.select("word", "key"), "word").select(
            F.col("key").alias("word"), F.col("word").alias("from_word")
        )
        fresh = (
            candidates.join(known, "word", "left_anti")
            .groupBy("word")
            .agg(F.min("from_word").alias("parent"))
            .select("word", F.lit(degree).alias("degree"), "parent")
            .checkpoint()
        )
        if fresh.isEmpty():
            break
        added = fresh if added is None else added.unionByName(fresh)
        known = known.unionByName(fresh.select("word")).checkpoint()
        frontier = fresh.select("word")
    if added is None:
        return frontier.sparkSession.createDataFrame([], "word STRING, degree INT, parent STRING")
    return added


def mutual_pairs(top: DataFrame) -> DataFrame:
    """Pairs each in the other's top list, word_a < word_b, with both totals."""
    a = top.select(F.col("word").alias("word_a"), F.col("key").alias("word_b"), F.col("count").alias("count_ab"))
    b = top.select(F.col("key").alias("word_a"), F.col("word").alias("word_b"), F.col("count").alias("count_ba"))
    return a.where(F.col("word_a") < F.col("word_b")).join(b, ["word_a", "word_b"]).select(
        "word_a", "word_b", "count_ab", "count_ba"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node on an edge with the smallest node of its connected component.

    Edges (src, dst) are taken as undirected. Each round a node takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label, which roughly halves the remaining distance. Labels only
    decrease, so the rounds end; they stop when no label changes.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("node", F.col("node").alias("cluster")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("cluster").alias("offer")
        )
        taken = labels.join(offered, "node", "left").select(
            "node", F.least("cluster", F.coalesce("offer", "cluster")).alias("cluster")
        )
        jumped = taken.join(
            taken.select(F.col("node").alias("cluster"), F.col("cluster").alias("via")), "cluster", "left"
        ).select("node", F.least("cluster", F.coalesce("via", "cluster")).alias("cluster")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("cluster", "before"), "node").where(
            F.col("cluster") != F.col("before")
        )
        labels = jumped
        if changed.isEmpty():
            break
    return labels


def _series(top: DataFrame, element: Column, name: str) -> DataFrame:
    ranked = top.groupBy("word").agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), element.alias("e")))).alias("r"))
    return ranked.select("word", F.transform("r", lambda x: x["e"]).alias(name))


def report(terms: DataFrame, top_places: DataFrame, top_edges: DataFrame) -> DataFrame:
    """Per term: places, connections and drill-downs as chart series, in rank order.

    Every list holds at most k entries, so collecting them per term is bounded.
    Terms without counts get empty lists.
    """
    places = _series(
        top_places,
        F.struct(F.col("key").alias("name"), F.col("count").alias("y"), F.lit("null").alias("drilldown")),
        "places",
    )
    connections = _series(
        top_edges,
        F.struct(F.col("key").alias("name"), F.col("count").alias("y"), F.col("key").alias("drilldown")),
        "connections",
    )
    points = _series(top_edges, F.struct(F.col("key").alias("name"), F.col("count").alias("y")), "data").withColumnRenamed(
        "word", "key"
    )
    drill = top_edges.select("word", "key", "rank").join(points, "key", "left")
    drilldowns = _series(
        drill,
        F.struct(
            F.col("key").alias("name"),
            F.col("key").alias("id"),
            F.coalesce(F.col("data"), F.array().cast(POINTS_TYPE)).alias("data"),
        ),
        "drilldowns",
    )
    return (
        terms.select("word")
        .join(places, "word", "left")
        .join(connections, "word", "left")
        .join(drilldowns, "word", "left")
        .select(
            "word",
            F.coalesce("places", F.array().cast(SERIES_TYPE)).alias("places"),
            F.coalesce("connections", F.array().cast(SERIES_TYPE)).alias("connections"),
            F.coalesce("drilldowns", F.array().cast(DRILLDOWN_TYPE)).alias("drilldowns"),
        )
    )
