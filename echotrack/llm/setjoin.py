"""Exact similarity join of documents on their sets of word shingles.

Two sets with a Jaccard similarity of at least t differ in few elements for
their size. So the universe of shingles is cut into segments by hash, more
segments than two similar sets have differences: in at least one segment both
must then hold the same subset. Each document is indexed by the subset in each
of its segments, and documents that share an entry are compared exactly.

How many segments are needed depends on the size of the sets. Sizes are dealt
into bands; a set is indexed for its own band, and also for the next smaller
one if smaller partners may look there. Short sets have too few shingles for
many segments. For them some segments may differ by one shingle: these are
indexed with all subsets that lack one shingle, and each makes up for two exact
segments. ``allocate`` picks the cheapest mix for every band.

There are more exact segments than needed, and a set is indexed only by its
largest subsets, as they are shared by chance least. Two similar sets with at
most d differences agree in all but d segments, so one of the d + 1 largest
subsets of either set is also in the other. The set whose last indexed subset
is the larger one finds the other there. Empty subsets are never indexed: a set
that would need them is indexed by each of its shingles besides.

Documents with equal sets are one class and are compared once. Shingles are
hashed to 64 bits, sets to 128.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import BASE, U64, mixed, shingle_sets
from echotrack.llm.linkage import SETS_SCHEMA, link_similar, set_frame
from echotrack.llm.storage import saved

# Documents assumed when entries are weighed against comparisons, the cost of a comparison in entries,
# and the chance that an unrelated document holds a given shingle.
PLANNED_DOCUMENTS = 1e9
COMPARISON_COST = 20.0
SHARED_BY_CHANCE = 1e-4
# A band spans so many steps from a size to that of its largest partner.
BAND_STEPS = 4


@lru_cache(maxsize=None)
def band_limits(percent: int, band: int) -> tuple[int, int]:
    """Smallest and largest set size of a band; a partner of a set is in its band or a neighbouring one."""
    low = band_limits(percent, band - 1)[1] + 1 if band else 1
    high = low
    for _ in range(BAND_STEPS):
        high = high * 100 // percent
    return low, high


def bands_of(size: int, percent: int) -> list[int]:
    """The band of a set and, if its smallest partner is in the band below, that one."""
    band = 0
    while band_limits(percent, band)[1] < size:
        band += 1
    return [band, band - 1] if band and 100 * band_limits(percent, band - 1)[1] >= percent * size else [band]


def differences(size: int, partner: int, percent: int) -> int:
    """The most elements that are in only one of two similar sets of these sizes."""
    return (100 - percent) * (size + partner) // (100 + percent)


@lru_cache(maxsize=None)
def allocate(percent: int, band: int) -> tuple[int, int]:
    """(exact, loose): the numbers of segments of each kind that cost least in a band.

    With d the most differences of two similar sets, d + 1 - 2 * loose exact
    segments are needed; a third more and four are added to choose from. More
    entries per set cost directly; small subsets cost by the comparisons of
    unrelated sets.
    """
    low, high = band_limits(percent, band)
    most = differences(high, high * 100 // percent, percent)
    best = None
    for loose in range(most // 2 + 2):
        needed = max(0, most + 1 - 2 * loose)
        exact = needed + needed // 3 + 4 if needed else 0
        share = low / (exact + loose)
        entries = needed + loose * (1 + share)
        largest = share + share**0.5  # the chosen subsets are larger than most by about the spread of their sizes
        chance = needed * SHARED_BY_CHANCE**largest + loose * share**2 * SHARED_BY_CHANCE ** max(share - 1, 0)
        cost = entries + COMPARISON_COST * PLANNED_DOCUMENTS * chance
        if best is None or cost < best[0]:
            best = cost, exact, loose
    return best[1], best[2]


def index_entries(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of one set of shingle hashes, and whether each is for the set's own band."""
    own, *below = (_band_entries(found, percent, band) for band in bands_of(len(found), percent))
    entries = np.concatenate([own, *below])
    return entries, np.arange(len(entries)) < len(own)


def _band_entries(found: np.ndarray, percent: int, band: int) -> np.ndarray:
    exact, loose = allocate(percent, band)
    segments = exact + loose
    high = band_limits(percent, band)[1]
    largest_partner = len(found) * 100 // percent if len(found) <= high else high
    needed = max(0, differences(len(found), largest_partner, percent) + 1 - 2 * loose)
    segment = (mixed(found, 1) % U64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    values, segment = mixed(found, 2)[order], segment[order]
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(values, dtype=U64)))
    bounds = np.searchsorted(segment, np.arange(segments + 1))
    sizes = np.diff(bounds)
    subset = sums[bounds[1:]] - sums[bounds[:-1]] + (np.arange(segments, dtype=U64) + U64(band << 32)) * U64(BASE)
    entry = mixed(subset)
    chosen = np.lexsort((entry[:exact], -sizes[:exact]))[:needed]
    chosen = chosen[sizes[chosen] > 0]
    out = [entry[chosen]]
    if loose:  # the last segments, also without each one of their shingles
        part = (segment >= exact) & (sizes[segment] > 1)
        out += [entry[exact:][sizes[exact:] > 0], mixed(subset[segment[part]] - values[part])]
    if len(chosen) < needed or (sizes[exact:] < 2).any():
        out.append(mixed(found + U64(band * BASE % 2**64), 5))
    return np.concatenate(out)


def similar_documents(documents: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` hundredths; component_id is the smallest id reachable by
    links. Words are runs without ASCII white space, with A to Z lower-cased.
    A text with fewer words than a shingle is one shingle; a null text or one
    without words has none and links with nothing. Rows without an id have no
    component; rows that repeat an id are one document with several texts.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(s), *set_hash(s)) for s in shingle_sets(batch["text"], words)]
            out = pd.DataFrame(sets, columns=["n", "h1", "h2"])
            yield out.assign(id=batch["id"].to_numpy())[["id", "n", "h1", "h2"]]

    sets = saved(rows.mapInPandas(describe, f"id {rows.schema['id'].dataType.simpleString()}, n long, h1 long, h2 long"), "shingle-sets")
    linkable = sets.where("n > 0 and id is not null")
    classes = saved(linkable.groupBy("n", "h1", "h2").agg(F.min("id").alias("node")), "set-classes")

    entries = rows.where("id is not null").mapInPandas(_indexer(words, percent), "bucket long, h1 long, own boolean")
    shared = entries.groupBy("bucket").agg(F.min("h1").alias("low"), F.max("h1").alias("high"), F.max("own").alias("own"))
    shared = saved(shared.where("low != high and own").select("bucket"), "shared-entries")
    members = entries.join(shared, "bucket").join(classes.select("h1", "node"), "h1").groupBy("bucket", "node").agg(F.max("own").alias("own"))
    members = saved(members, "index-members")

    texts = rows.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi")

    def list_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield set_frame(batch["id"], shingle_sets(batch["text"], words))

    compared = saved(texts.mapInPandas(list_sets, SETS_SCHEMA), "compared-sets")
    found = link_similar(members, compared, percent)

    named = classes.join(found, "node", "left").select("n", "h1", "h2", F.coalesce("component", "node").alias("component"))
    out = sets.join(named, ["n", "h1", "h2"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def set_hash(found: np.ndarray) -> tuple[int, int]:
    return tuple(int(mixed(found, seed).sum(dtype=U64).astype(np.int64)) for seed in (3, 4))


def _indexer(words: int, percent: int):
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, entries, sets, size = set(), [], [], 0
            for found in shingle_sets(batch["text"], words):
                key = set_hash(found)
                if len(found) and key not in seen:  # copies in a batch give their entries once
                    seen.add(key)
                    entries.append(index_entries(found, percent))
                    sets.append(np.full(len(entries[-1][0]), key[0]))
                    size += len(sets[-1])
                    if size > 500_000:
                        yield _entry_frame(entries, sets)
                        entries, sets, size = [], [], 0
            if entries:
                yield _entry_frame(entries, sets)

    return index


def _entry_frame(entries: list[tuple[np.ndarray, np.ndarray]], sets: list[np.ndarray]) -> pd.DataFrame:
    buckets, own = (np.concatenate(x) for x in zip(*entries, strict=True))
    return pd.DataFrame({"bucket": buckets.view(np.int64), "h1": np.concatenate(sets), "own": own})


def keep_one(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents`` with only the smallest id of every component, columns unchanged.

    Rows without an id are told apart by a 62-bit hash of their texts. They
    lose to rows with an id, and equal texts among them are one document.
    """
    unnamed = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(text_col), 2)
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(id_col, unnamed).alias("id"), F.col(text_col).alias("text"))
    found = similar_documents(rows.select("id", "text"), id_col="id", text_col="text", **options).where("id != component_id")
    dropped = saved(found.select(F.col("id").alias("dropped")).distinct(), "near-copies")
    return rows.join(dropped, F.col("id") == F.col("dropped"), "left_anti").select("row.*")
