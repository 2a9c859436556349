"""Linking similar items into components without comparing all pairs of a group.

Candidate search puts items that may be similar into buckets. Within a bucket
every item is compared with a few hubs, one after the other; verified links
join items to components. Only items that are still apart are then compared
with the rest of their bucket. A large group of near copies thus costs a few
comparisons per item, and no link that could join two components is missed.

Where many items of a bucket stay apart, each is described by how it differs
from what most of them have in common. Similar items share some of these
differences, or both are so close to the common elements that one more hub links
them. So only items that share a rare difference are compared, whether a bucket
holds edited copies of one text or texts with little in common.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import U64, mixed
from echotrack.llm.storage import saved

HUB_TURNS = (1, 1, 1, 1)  # hubs that each turn compares with
WORDS = 8  # 64-bit words in the parity of a set
LARGE_BUCKET = 1000  # members that are still apart, up to which all of them are compared
SETS_SCHEMA = "node long, n long, " + ", ".join(f"p{i} long" for i in range(WORDS)) + ", shingles array<long>"


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is named for its smallest node.

    In turns, all larger neighbours of a node and then all its smaller ones
    are linked to the smallest node in sight, until only stars are left.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node != component")
    links = saved(links.distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("component", "node"))
        low = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        links = both.join(low, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = saved(links.where("node != component").distinct(), "large-stars")
        low = links.groupBy("node").agg(F.min("component").alias("low"))
        moved = links.join(low, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = saved(moved.union(low).where("node != component").distinct(), "small-stars")
    centres = links.select(F.col("component").alias("node"), "component").distinct()
    return links.union(centres)


def _are_stars(links: DataFrame) -> bool:
    twice = links.groupBy("node").count().where("count > 1")
    chained = links.join(links.select(F.col("node").alias("c")), F.col("component") == F.col("c"), "left_semi")
    return twice.isEmpty() and chained.isEmpty()


def set_frame(nodes: Iterable[int], sets: Iterable[np.ndarray]) -> pd.DataFrame:
    """Rows of SETS_SCHEMA for sets of shingle hashes."""
    sets = list(sets)
    marks = np.stack([parity(s) for s in sets]) if sets else np.zeros((0, WORDS), np.int64)
    frame = pd.DataFrame(marks, columns=[f"p{i}" for i in range(WORDS)])
    frame.insert(0, "node", list(nodes))
    frame.insert(1, "n", [len(s) for s in sets])
    frame["shingles"] = [s.view(np.int64) for s in sets]
    return frame


def parity(found: np.ndarray) -> np.ndarray:
    """One bit for each of many groups of elements: whether the set holds an odd number of them.

    Each element in which two sets differ changes one bit, so sets differ in
    at least as many elements as their parities differ in bits.
    """
    counts = np.bincount((mixed(found, 8) % U64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def link_similar(members: DataFrame, sets: DataFrame, percent: int, hub_turns: tuple[int, ...] = HUB_TURNS) -> DataFrame:
    """(node, component) of all nodes in a pair of similar sets that share a bucket.

    Sets are similar when their Jaccard similarity is at least ``percent``
    hundredths. ``members`` has (bucket, node), nodes being longs, and ``own``:
    two nodes are only compared in a bucket that is the own one of either.
    ``sets`` has the columns of SETS_SCHEMA for every node. Few turns with many
    hubs suit buckets with few members, many turns with one hub suit large ones.
    """
    apart = saved(members, "bucket-members")
    marks = saved(sets.drop("shingles"), "set-parities")
    links = None
    for turn, count in enumerate(hub_turns):
        chosen = (F.min_by(F.struct("node", "own"), F.xxhash64(F.lit(turn + len(hub_turns) * i), "node")) for i in range(count))
        hubs = apart.groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("hubs")).select("bucket", F.explode("hubs").alias("hub"))
        pairs = apart.join(saved(hubs, "hubs"), "bucket").where("node != hub.node and (own or hub.own)")
        verified = _verified(_ordered(pairs, "node", "hub.node"), marks, sets, percent)
        links = verified if links is None else saved(links.union(verified), "all-links")
        found = saved(connected_components(links), "components")
        apart = _apart(apart, found)
        if apart.isEmpty():
            return found
    sizes = apart.groupBy("bucket").agg((F.count("*") > LARGE_BUCKET).alias("large"))
    apart = apart.join(saved(sizes, "bucket-sizes"), "bucket")
    large = saved(apart.where("large"), "large-buckets")
    to_closest = None
    if large.isEmpty():
        apart = apart.withColumn("rare", F.lit(0).cast("long"))
    else:
        groups, differences = _centred(large, sets)
        to_closest = _to_closest(groups, differences, percent)
        apart = saved(_parted(apart.where("not large").unionByName(groups), differences, percent), "bucket-parts")
    main = apart.groupBy("bucket", "rare").agg(
        F.min_by("component", "node").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    main = saved(main.where("low != high").drop("low", "high"), "main-components")
    apart = apart.join(main, ["bucket", "rare"]).select("bucket", "rare", "node", "own", "component", (F.col("component") != F.col("main")).alias("outside"))
    apart = saved(apart.join(marks, "node"), "apart")
    left, right = _prefixed(apart, "a_"), _prefixed(apart.where("outside"), "b_")
    new = "a_component != b_component and (a_own or b_own) and (not a_outside or a_node < b_node)"
    same = (F.col("a_bucket") == F.col("b_bucket")) & (F.col("a_rare") == F.col("b_rare"))
    pairs = left.join(right, same & F.expr(new) & _may_be_similar(percent)).select("a_node", "b_node")
    pairs = pairs if to_closest is None else pairs.union(to_closest)
    rest = _verified(_ordered(pairs, "a_node", "b_node"), marks, sets, percent)
    return found if rest.isEmpty() else connected_components(links.union(rest))


def _centred(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` with connected buckets as one, and their ``sets`` with only the differences from the centre as shingles.

    A node is in one bucket then, however many it was in. The centre of a bucket
    holds the elements of more than half of its sets. A set differs from it in the
    elements that only one of the two holds. Two sets differ from each other in
    the elements in which only one of them differs from the centre.
    """
    first = members.groupBy("bucket").agg(F.min("node").alias("b"))
    groups = connected_components(members.join(first, "bucket").select(F.col("node").alias("a"), "b"))
    nodes = members.select("node", "component", F.lit(True).alias("own"), "large").distinct()
    members = saved(nodes.join(groups.select("node", F.col("component").alias("bucket")), "node"), "connected-buckets")

    held = saved(sets.select("node", "n", "shingles").join(members.select("node", "bucket"), "node"), "large-bucket-sets")
    half = held.groupBy("bucket").agg((F.count("*") / 2).alias("half"))
    holders = held.select("bucket", F.explode("shingles").alias("shingle")).groupBy("bucket", "shingle").count()
    centres = holders.join(half, "bucket").where("count > half").groupBy("bucket").agg(F.collect_list("shingle").alias("found"))
    centre = F.coalesce("found", F.array().cast("array<long>"))
    differences = F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles"))
    return members, saved(held.join(centres, "bucket", "left").select("node", "n", differences.alias("shingles")), "differences")


def _to_closest(members: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node and the one of its bucket that is closest to the centre for its size.

    Two similar sets that share no difference from the centre are both similar to that one.
    """
    distance = (100 + percent) * F.size("shingles") - (100 - percent) * F.col("n")
    found = members.join(differences.select("node", distance.alias("distance")), "node")
    closest = found.groupBy("bucket").agg(F.min_by(F.struct("node", "component"), "distance").alias("closest"))
    return members.join(closest, "bucket").where("component != closest.component").select("node", "closest.node")


def _parted(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with a column ``rare`` that parts large buckets; similar sets of a bucket have a part in common.

    Members of a large bucket have a row for each of their rarest shingles, which
    may be differences from a centre. If these outnumber the elements in which a
    set may differ from a similar one, the rarest one that both have is among
    them, for both sets.
    """
    large = saved(members.where("large").drop("large"), "members-to-part")
    small = members.where("not large").drop("large").withColumn("rare", F.lit(0).cast("long"))
    if large.isEmpty():
        return small
    held = sets.join(large.select("node").distinct(), "node", "left_semi")
    # A node may have several sets, or one set several times.
    shingles = held.select("node", F.xxhash64("shingles").alias("version"), "n", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("sets"))
    rarest = F.array_sort(F.collect_set(F.struct("sets", "shingle")))
    enough = F.floor(F.col("n") * (100 - percent) / percent).cast("int") + 1
    ranked = shingles.join(counts, "shingle").groupBy("node", "version", "n").agg(rarest.alias("ranked"))
    rare = ranked.select("node", F.explode(F.slice("ranked", F.lit(1), enough)).alias("found")).select("node", "found.shingle").distinct()
    return small.unionByName(large.join(rare.withColumnRenamed("shingle", "rare"), "node"))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + c for c in df.columns))


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return saved(pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct(), "candidate-pairs")


def _may_be_similar(percent: int) -> Column:
    """Whether the parities of two sets (columns a_ and b_) allow a similarity of ``percent`` hundredths."""
    bits = sum((F.bit_count(F.col(f"a_p{i}").bitwiseXOR(F.col(f"b_p{i}"))) for i in range(WORDS)), F.lit(0))
    return (100 + percent) * bits <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def _verified(pairs: DataFrame, marks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of nodes whose sets are similar."""
    close = pairs.join(_prefixed(marks, "a_"), F.col("a") == F.col("a_node")).join(
        _prefixed(marks, "b_"), (F.col("b") == F.col("b_node")) & _may_be_similar(percent))
    close = saved(close.select("a", "b"), "close-pairs")
    both: Column = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias("s" + x)) for x in "ab")
    return saved(close.join(left, "a").join(right, "b").where(similar).select("a", "b").distinct(), "similar-pairs")


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members with their component, of the buckets that still hold more than one."""
    labelled = members.select("bucket", "node", "own").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2")
    mixed_buckets = saved(mixed_buckets.select("bucket"), "mixed-buckets")
    return saved(labelled.join(mixed_buckets, "bucket", "left_semi"), "still-apart")
