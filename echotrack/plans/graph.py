"""Jobs that follow the co-occurrence graph: drill-downs, expansion, clusters
and the per-term report.

The graph is the stored word totals: an edge goes from a term to each of its
top connections. Every job first reduces the totals to each word's top k
(a window group limit, so a hot word is cut to k rows inside each task) and
then works on that bounded edge list with joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echotrack.operators import cooccur as C
from echotrack.operators import graph as G
from echotrack.operators import match as M
from echotrack.operators import rank as R
from echotrack.plans import inputs
from echotrack.plans.ingest import publish
from echotrack.plans.stored import PLACES, WORD_EDGES, ranked_top
from echotrack.session import checkpoint_root, scratch_path
from echotrack.sources import terms as TR
from echotrack.streaming.store import VersionedTable


def drilldown(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each user term's top k connections, that connection's own top k."""
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k)
    users = TR.user_terms(inputs.tracked(spark, data_dir))
    return G.two_hop(users, top)


def second_degree_expansion(registry: DataFrame, top: DataFrame) -> DataFrame:
    """New degree-2 terms: the user terms' top connections not yet registered.

    ``registry`` has word and degree (one row per word); ``top`` has word, key.
    The limit comes before the exclusion, so a term may yield fewer than k.
    """
    users = registry.where(F.col("degree") == 1).select("word")
    return G.expand(top, known=registry.select("word"), frontier=users, max_degree=2)


def expand_and_register(registry: VersionedTable, top: DataFrame, registered_at: dt.datetime,
                        topic: str, sink_format: str = "text") -> DataFrame:
    """Add the user terms' new top connections to the registry and publish them.

    Reads the registry's current version, writes a new version with the added
    words (degree 2, parent, registration time) and publishes each added word
    as a message for the term topic. Returns the added words; a rerun finds
    them registered and adds nothing.
    """
    spark = top.sparkSession
    current = registry.read().select(*TR.REGISTRY_COLUMNS)
    added = second_degree_expansion(current, top).checkpoint()
    if not added.isEmpty():
        stamped = added.withColumn("registered_at", F.lit(registered_at).cast("timestamp"))
        # Published first: a run that fails in between adds and publishes the same words again.
        publish(added.select(F.col("word").alias("value")), sink_format, topic)
        registry.write(current.unionByName(stamped))
    return added if not added.isEmpty() else spark.createDataFrame([], "word STRING, degree INT, parent STRING")


def second_degree_expansion_job(spark: SparkSession, data_dir: str, k: int = 10,
                                now: dt.datetime | None = None) -> DataFrame:
    """Register the user terms' top k stored connections as degree-2 terms."""
    checkpoint_root(spark)
    registry = VersionedTable(spark, scratch_path(spark, "registry"))
    registry.write(TR.earliest_registration(inputs.tracked(spark, data_dir)).select(*TR.REGISTRY_COLUMNS))
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k).select("word", "key")
    when = now or dt.datetime.now(dt.timezone.utc)
    return expand_and_register(registry, top, when, scratch_path(spark, "term-topic"))


def expand_multi_hop(spark: SparkSession, data_dir: str, k: int = 10, max_degree: int = 4,
                     now: dt.datetime | None = None) -> DataFrame:
    """Repeat expansion hop after hop from all registered words, up to ``max_degree``.

    Every round takes the top k connections of the previous round's new
    words. The added words are registered with their degree and parent in a
    new registry version, and returned.
    """
    checkpoint_root(spark)
    reg = TR.earliest_registration(inputs.tracked(spark, data_dir)).select(*TR.REGISTRY_COLUMNS)
    known = reg.select("word")
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k).select("word", "key").checkpoint()
    added = G.expand(top, known=known, frontier=known, max_degree=max_degree)
    registry = VersionedTable(spark, scratch_path(spark, "registry"))
    stamp = F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    registry.write(reg.unionByName(added.withColumn("registered_at", stamp)))
    return registry.read().where(F.col("degree") >= 2).join(added.select("word"), "word").select("word", "degree", "parent")


def word_network_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The word network of the stored posts, from a registry of the stored terms."""
    registry = VersionedTable(spark, scratch_path(spark, "registry"))
    registry.write(TR.earliest_registration(inputs.tracked(spark, data_dir)).select(*TR.REGISTRY_COLUMNS))
    posts = inputs.clean_posts(spark, data_dir).select("text")
    return word_network(registry, posts, inputs.stop_list(spark, data_dir), k)


def word_network(registry: VersionedTable, posts: DataFrame, stop: DataFrame, k: int = 10, now: dt.datetime | None = None) -> DataFrame:
    """Each user term's top k connections in the posts, and the top k of each of those.

    The connections found first are registered as degree-2 terms and published
    for the streaming jobs; their own connections are counted over all posts.
    """
    spark = posts.sparkSession
    checkpoint_root(spark)

    def top(terms: DataFrame, name: str) -> DataFrame:
        counts = C.count_pairs(C.neighbour_pairs(M.match_terms(posts, terms), stop), "word", "neighbour")
        path = scratch_path(spark, name)
        R.top_k(counts, ["word"], k, key_col="neighbour").write.parquet(path)
        return spark.read.parquet(path)

    first = top(registry.read().where(F.col("degree") == 1).select("word"), "first-degree")
    expand_and_register(registry, first.select("word", F.col("neighbour").alias("key")), now or dt.datetime.now(dt.timezone.utc), scratch_path(spark, "term-topic"))
    second = top(first.select(F.col("neighbour").alias("word")).distinct(), "second-degree")
    first = first.select("word", "neighbour", F.col("count").alias("neighbour_count"), F.col("rank").alias("neighbour_rank"))
    return first.join(second.toDF("neighbour", "second", "second_count", "second_rank"), "neighbour", "left").select(
        "word", "neighbour", "neighbour_count", "neighbour_rank", "second", "second_count", "second_rank")


def mutual_top_connections(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Pairs of words each in the other's top k connections."""
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k)
    return G.mutual_pairs(top)


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Connected groups of words through top-k connections, labelled by their smallest word."""
    checkpoint_root(spark)
    top = ranked_top(inputs.count_writes(spark, data_dir), WORD_EDGES, k).select("word", "key")
    return G.connected_components(top.select(F.col("word").alias("src"), F.col("key").alias("dst")))


def term_report_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One row per user term: top places, top connections and their drill-downs,
    shaped as chart series."""
    writes = inputs.count_writes(spark, data_dir)
    users = TR.user_terms(inputs.tracked(spark, data_dir))
    return G.report(users, ranked_top(writes, PLACES, k), ranked_top(writes, WORD_EDGES, k))
