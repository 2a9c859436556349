"""Passages that repeat across documents, exactly or nearly.

Texts are cut into passages where their words say so: before every run of three
words whose hash is the smallest of all runs within ``REACH`` words. Copied text
is thus cut in the same places wherever it was pasted, in whatever lines it is
set. Each passage gets MinHash
signatures over its word shingles, cut into bands; passages that agree in a
band are compared by exact Jaccard similarity, and verified pairs are joined
to clusters. The earliest passage of a cluster stays, the others are reported
for removal.

Passages with the same words are one class and are compared once. Bands are
chosen for the threshold: as few as keep the chance of missing a pair at the
threshold below ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import BASE, U64, Words, grouped, mixed, shingle_sets, words_of
from echotrack.llm.linkage import SETS_SCHEMA, link_similar, set_frame
from echotrack.llm.storage import saved

MISSED = 0.005
ROWS = 1  # signatures per band; with one, the fewest bands reach the same recall, and chance hits are rare among shingles of words
REACH = 6


def bands_for(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**ROWS)) if threshold < 1 else 1


def repeated_passages(documents: DataFrame, threshold: float = 0.8, words: int = 5, min_words: int = 7, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per passage to remove: (id, start, size, n_words, keep_id, keep_start, cluster_size).

    Places are bytes of the UTF-8 text. Words are runs without ASCII white
    space, with A to Z lower-cased; passages of fewer than ``min_words`` words
    are never reported, and ``min_words`` must be at least ``words``. The
    passage with the smallest (id, start) of a cluster stays. Null and empty texts hold no passage; rows without an id are left
    out; rows that repeat an id are versions of one document, and a passage at
    the same place of two versions is one passage.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())

    def list_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in grouped(batch["text"]):
                found = _Passages(words_of(group), min_words)
                ids = batch["id"].to_numpy()[at : at + len(group)][found.owner]
                at += len(group)
                yield pd.DataFrame({"id": ids, "start": found.start, "size": found.size, "n_words": found.last - found.first, "node": found.content()})

    def list_bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in grouped(batch["text"]):
                found = _Passages(words_of(group), min_words)
                buckets, nodes = found.bands(words, bands_for(threshold))
                yield pd.DataFrame({"bucket": buckets, "node": nodes})

    passages = saved(texts.mapInPandas(list_passages, "id long, start long, size long, n_words long, node long"), "passages")
    place = F.struct("id", "start", "size")
    classes = saved(passages.groupBy("node").agg(F.min(place).alias("place"), F.count("*").alias("n")), "passage-classes")

    bands = texts.mapInPandas(list_bands, "bucket long, node long")
    # Copies were merged when the bands were listed, so a bucket is no larger than its different passages.
    bucket = Window.partitionBy("bucket")
    shared = bands.select("*", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high")).where("low != high")
    members = saved(shared.select("bucket", "node").distinct(), "band-members")

    wanted = members.select("node").distinct().join(classes, "node").groupBy("place.id").agg(F.collect_list(F.struct("node", "place.start", "place.size")).alias("parts"))
    held = texts.join(wanted, "id").select("text", "parts")

    def list_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, parts = [], []
            for text, wanted_parts in zip(batch["text"], batch["parts"], strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                nodes += [p["node"] for p in wanted_parts]
                parts += [data[p["start"] : p["start"] + p["size"]].decode("utf-8", "surrogatepass") for p in wanted_parts]
            yield set_frame(nodes, shingle_sets(parts, words))

    sets = saved(held.mapInPandas(list_sets, SETS_SCHEMA), "passage-sets")
    linked = link_similar(members.withColumn("own", F.lit(True)), sets, round(100 * threshold), hub_turns=(4,))

    repeated = classes.join(linked, "node", "left").where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    repeated = saved(repeated, "repeated-passages")
    clusters = repeated.groupBy("component").agg(F.min("place").alias("keep"), F.sum("n").alias("cluster_size"))
    named = saved(repeated.join(clusters, "component").select("node", "keep", "cluster_size"), "passage-clusters")
    out = passages.join(named, "node").where(F.struct("id", "start") != F.struct("keep.id", "keep.start")).distinct()
    return out.select(F.col("id").alias(id_col), "start", "size", "n_words", F.col("keep.id").alias("keep_id"), F.col("keep.start").alias("keep_start"), "cluster_size")


class _Passages:
    """The passages of a group of texts: text number, words first to last - 1, and byte place in the text."""

    def __init__(self, words: Words, min_words: int):
        self.hashes = words.hashes
        count = np.diff(words.bounds)
        stops = np.union1d(np.flatnonzero(cuts(words)), words.bounds[1:][count > 0])
        self.first, self.last = np.concatenate(([0], stops))[: len(stops)], stops
        enough = self.last - self.first >= min_words
        self.first, self.last = self.first[enough], self.last[enough]
        self.owner = np.searchsorted(words.bounds, self.first, side="right") - 1
        self.start = words.starts[self.first] - words.offsets[self.owner]
        self.size = words.ends[self.last - 1] - words.starts[self.first]

    def content(self) -> np.ndarray:
        """A hash of each passage's sequence of words."""
        if not len(self.first):
            return np.zeros(0, np.int64)
        place = np.zeros(len(self.hashes), np.int64)
        place[self.first[0] :] = np.arange(self.first[0], len(place)) - np.repeat(self.first, np.diff(np.append(self.first, len(place))))
        values = mixed(self.hashes ^ mixed(place.astype(U64), 5), 6)
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(values, dtype=U64)))
        return mixed(sums[self.last] - sums[self.first], 7).view(np.int64)

    def bands(self, words: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
        """(bucket, content) for every band of every passage."""
        nodes = self.content()
        nodes, keep = np.unique(nodes, return_index=True)
        if not len(nodes):
            return np.zeros(0, np.int64), nodes
        first, last = self.first[keep], self.last[keep] - words + 1
        total = np.full(len(self.hashes) - words + 1, words, U64)
        for i in range(words):
            total = total * U64(BASE) + self.hashes[i : len(self.hashes) - words + 1 + i]
        order = np.argsort(first)
        edges = np.stack([first[order], last[order]], axis=1).ravel()
        out = []
        for band in range(bands):
            key = np.full(len(nodes), band, U64)
            for row in range(ROWS):
                values = np.append(mixed(total, 11 + band * ROWS + row), U64(0))
                key = mixed(key * U64(BASE) + np.minimum.reduceat(values, edges)[::2])
            out.append(key)
        return np.concatenate(out).view(np.int64), np.tile(nodes[order], bands)


def cuts(words: Words) -> np.ndarray:
    """Whether a passage starts at each word, as far as the words of its own text tell."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    following = np.concatenate((words.hashes, np.zeros(2, U64)))
    runs = mixed((words.hashes * U64(BASE) + following[1:-1]) * U64(BASE) + following[2:], 9)
    whole = np.concatenate((text, [-1, -1]))[2:] == text  # the run ends in the same text
    runs[~whole] = U64(2**64 - 1)
    smallest = whole.copy()
    for step in range(1, REACH + 1):
        near = text[step:] == text[:-step]
        smallest[step:] &= ~near | (runs[step:] < runs[:-step])  # of equal runs, the first counts
        smallest[:-step] &= ~near | (runs[:-step] <= runs[step:])
    return smallest
