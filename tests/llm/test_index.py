"""The index of the similarity join finds every pair of similar sets."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from echotrack.llm import linkage
from echotrack.llm.linkage import SETS_SCHEMA, _parted, link_similar, set_frame
from echotrack.llm.setjoin import index_entries


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_an_entry(percent):
    random = np.random.default_rng(percent)
    for _ in range(1500):
        shared = int(np.exp(random.uniform(0, 6)))
        most = shared * (100 - percent) // percent
        only_one, only_other = sorted(random.integers(0, most + 1, 2))
        only_other -= only_one  # together at most the differences that the threshold allows
        values = random.integers(0, 2**63, shared + most).astype(np.uint64)
        one = values[: shared + only_one]
        other = np.concatenate((values[:shared], values[shared + only_one : shared + only_one + only_other]))
        if only_one + only_other == 0:
            continue  # equal sets are one class and need no entry
        (a, own_a), (b, own_b) = index_entries(one, percent), index_entries(other, percent)
        assert np.isin(a[own_a], b).any() or np.isin(b[own_b], a).any()


def test_a_bucket_of_different_sets_is_parted(spark):
    random = np.random.default_rng(1)
    common = random.integers(0, 2**63, 3).astype(np.uint64)  # in every set, which is why all are in one bucket
    sets = [np.concatenate((common, random.integers(0, 2**63, 17).astype(np.uint64))) for _ in range(1200)]
    for i in range(0, 100, 2):  # pairs that differ in 1 or 2 of 20 elements
        sets[i + 1] = sets[i].copy()
        sets[i + 1][-1 - i % 4 // 2 :] += np.uint64(1)
    frame = set_frame(range(1200), sets)
    frame["shingles"] = [s.tolist() for s in frame["shingles"]]
    table = spark.createDataFrame(frame, SETS_SCHEMA).localCheckpoint()
    members = spark.range(1200).select(F.lit(7).cast("long").alias("bucket"), F.col("id").alias("node"), F.lit(True).alias("own"))

    found = {r.node: r.component for r in link_similar(members, table, 80, hub_turns=(1,)).collect()}
    assert found == {i: i - i % 2 for i in range(100)}

    parts = _parted(members.withColumn("large", F.lit(True)), table, 80).groupBy("rare").agg(F.collect_list("node").alias("nodes")).collect()
    compared = Counter(pair for part in parts for pair in combinations(sorted(part.nodes), 2))
    assert set(compared) == {(i, i + 1) for i in range(0, 100, 2)}  # of 719,400 pairs in the bucket


def test_edited_copies_of_one_text_are_compared_by_their_edits(spark, monkeypatch):
    random = np.random.default_rng(2)
    text = random.integers(0, 2**63, 150).astype(np.uint64)
    sets = [text.copy() for _ in range(1100)]
    for i, copy in enumerate(sets):  # the first ten are similar to each other, all others only to their neighbour
        edits = 3 if i < 10 else 10
        copy[random.choice(150, edits, replace=False)] = random.integers(0, 2**63, edits).astype(np.uint64)
        if i >= 10 and i % 2:
            copy[:] = sets[i - 1]
            copy[i % 150] += np.uint64(1)
    frame = set_frame(range(1100), sets)
    frame["shingles"] = [s.tolist() for s in frame["shingles"]]
    table = spark.createDataFrame(frame, SETS_SCHEMA).localCheckpoint()
    buckets = spark.range(5).select(F.col("id").alias("bucket"))
    members = buckets.crossJoin(spark.range(1100).select(F.col("id").alias("node"), F.lit(True).alias("own")))
    rows = {}

    def counted(df, name, saved=linkage.saved):
        table = saved(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(linkage, "saved", counted)
    found = {r.node: r.component for r in link_similar(members, table, 90, hub_turns=(1,)).collect()}
    assert found == {i: i - i % 2 if i >= 10 else 0 for i in range(1100)}
    assert rows["apart"] <= 1100 * 17  # a row for each edit that two sets share, not for each bucket as well
