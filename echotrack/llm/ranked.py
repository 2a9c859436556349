"""Ranked lexical search: the best documents for every item of a query set.

A document scores the sum of its impacts for an item's terms. Documents are
searched in blocks. Within a block every term has a posting list in document
order with a sparse table, which gives the maximum impact of any range of the
list in two look-ups. The search starts with the interval of all documents of
the block. The sum of the terms' maxima bounds the score of every document in
an interval, so the intervals with the highest bounds are taken first. Each is
split at the document with the largest single impact, which is scored exactly,
and both sides get bounds of their own. The search ends when no bound reaches
the k-th best score found, so no better document can be missed.

Only postings of terms that some item holds are kept. Items are taken in
blocks too, each with one pass over the documents, so what is sent to the
tasks has a size bound whatever the number of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import IS_PUNCTUATION, grouped, words_of
from echotrack.llm.storage import saved

ITEM_BYTES = 4_000_000  # text of the items searched in one pass
BLOCK_POSTINGS = 1_000_000  # postings of the documents searched together in a task
AT_ONCE = 256  # intervals split in one step
NO_ID = -(2**63)
POSTINGS_SCHEMA = "doc long, n long, terms array<int>, counts array<int>"
HITS_SCHEMA = "item long, doc long, score long"


class Items(NamedTuple):
    """A block of items: their ids, and for each the numbers of its terms and how often it holds them."""

    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: np.ndarray  # sorted hashes of all terms


def top_documents(documents: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents of each item with a score above 0.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased. A term's weight is floor(1000 * ln((2N + 2) /
    (2df + 1))), N being the documents with a term; its impact in a document is
    weight * (10^9 tf div (1000 tf + 12 m)) with m = 75 + 25 n N div L, for n
    terms in the document and L in all. Equal scores rank by ascending id.

    Null and empty texts hold no terms. Rows that repeat a document id are
    ranked as documents of their own; rows without an id count in the
    statistics but are never returned. Rows that repeat an item id are one item
    with the terms of all their texts.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "text")
    item_type = items.schema[item_col].dataType.simpleString()
    found = [_search_block(texts, block, k, item_type) for block in _item_blocks(items.select(item_col, "text"))]
    empty = documents.sparkSession.createDataFrame([], f"item {item_type}, rank int, doc long, score long")
    return reduce(DataFrame.union, found, empty).toDF(item_col, "rank", id_col, "score")


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    texts = items.toDF("item", "text").groupBy("item").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    ids, held, size = [], [], 0
    for row in texts.toLocalIterator():
        data = row.text.encode()
        ids.append(row.item)
        held.append(np.unique(words_of([data], IS_PUNCTUATION).hashes, return_counts=True))
        size += len(data)
        if size >= ITEM_BYTES:
            yield _numbered(ids, held)
            ids, held, size = [], [], 0
    if ids:
        yield _numbered(ids, held)


def _numbered(ids: list, held: list[tuple[np.ndarray, np.ndarray]]) -> Items:
    vocabulary = np.unique(np.concatenate([hashes for hashes, _ in held]))
    return Items(ids, [np.searchsorted(vocabulary, hashes) for hashes, _ in held], [repeats for _, repeats in held], vocabulary)


def _search_block(texts: DataFrame, items: Items, k: int, item_type: str) -> DataFrame:
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((items.terms, items.repeats, items.vocabulary))

    def list_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, vocabulary = shared.value
        for batch in batches:
            at = 0
            for group in grouped(batch["text"]):
                n, terms, counts = postings_of(group, vocabulary)
                yield pd.DataFrame({"doc": batch["id"].to_numpy()[at : at + len(group)], "n": n, "terms": terms, "counts": counts})
                at += len(group)

    postings = saved(texts.mapInPandas(list_postings, POSTINGS_SCHEMA).where("n > 0"), "postings")
    total = postings.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(items.vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        all_terms, all_repeats, _ = shared.value
        for block in _document_blocks(batches):
            index = Index.of(block, weights, total.documents, total.terms)
            found = [index.best(terms, repeats, k) for terms, repeats in zip(all_terms, all_repeats, strict=True)]
            item = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
            docs, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"item": item, "doc": docs, "score": scores})

    hits = postings.where(F.col("doc") != NO_ID).mapInPandas(search, HITS_SCHEMA)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    best = saved(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-documents")
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, name {item_type}")
    return best.join(F.broadcast(names), "item").select("name", "rank", "doc", "score")


def postings_of(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per text: its number of terms, those in the sorted vocabulary by number, and how often each occurs."""
    words = words_of(texts, IS_PUNCTUATION)
    number = np.searchsorted(vocabulary, words.hashes)
    known = np.flatnonzero(np.append(vocabulary, 0)[number] == words.hashes) if len(vocabulary) else number[:0]
    owner = np.searchsorted(words.bounds, known, side="right") - 1
    pairs, counts = np.unique(owner * max(len(vocabulary), 1) + number[known], return_counts=True)
    owner, terms = np.divmod(pairs, max(len(vocabulary), 1))
    edges = np.searchsorted(owner, np.arange(1, len(texts)))
    return np.diff(words.bounds), np.split(terms.astype(np.int32), edges), np.split(counts.astype(np.int32), edges)


def _document_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        sizes = batch["terms"].str.len().cumsum().to_numpy()
        for part in np.split(np.arange(len(batch)), np.searchsorted(sizes, np.arange(BLOCK_POSTINGS, sizes[-1] if len(sizes) else 0, BLOCK_POSTINGS))):
            held.append(batch.iloc[part])
            size += int(held[-1]["terms"].str.len().sum())
            if size >= BLOCK_POSTINGS:
                yield pd.concat(held)
                held, size = [], 0
    if size:
        yield pd.concat(held)


class Index(NamedTuple):
    """Posting lists of a block of documents, one after the other, with a sparse table for range maxima."""

    ids: np.ndarray  # ascending; documents are numbered by their place here
    keys: np.ndarray  # term * len(ids) + document, ascending
    impacts: np.ndarray
    starts: np.ndarray  # the list of term t is starts[t] to starts[t + 1]
    highest: np.ndarray  # highest[j, i]: place of the largest impact among the 2 ** j postings from i

    @classmethod
    def of(cls, block: pd.DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> Index:
        block = block.sort_values("doc")
        sizes = block["terms"].str.len().to_numpy().astype(np.int64)
        terms, tf = (np.concatenate(block[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
        length = 75 + 25 * block["n"].to_numpy() * documents // all_terms
        impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, sizes)))
        keys = terms * len(block) + np.repeat(np.arange(len(block)), sizes)
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        starts = np.searchsorted(keys, np.arange(len(weights) + 1) * len(block))
        levels = [np.arange(len(keys), dtype=np.int32)]
        for j in range(int(np.diff(starts).max()).bit_length() - 1):
            left, right = levels[-1], np.append(levels[-1][2**j :], levels[-1][-1:].repeat(2**j))[: len(keys)]
            levels.append(np.where(impacts[left] >= impacts[right], left, right))
        return cls(block["doc"].to_numpy(), keys, impacts, starts, np.stack(levels))

    def bounds(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of list ranges, one range per term: the sum of their maxima, and the document with the largest."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = len(self.keys) - 1
        one, other = self.highest[level, np.minimum(low, last)], self.highest[level, np.clip(high - (1 << level), 0, last)]
        best = np.maximum(self.impacts[one], self.impacts[other])
        place = np.where(self.impacts[one] >= self.impacts[other], one, other)
        best = np.where(size > 0, best * repeats, 0)
        largest = best.argmax(axis=1)
        return best.sum(axis=1), self.keys[place[np.arange(len(place)), largest]] % len(self.ids)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for an item, those with equal scores by ascending id."""
        held = self.starts[terms] < self.starts[terms + 1]
        terms, repeats = terms[held], repeats[held]
        docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        if not len(terms):
            return docs, scores
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        bound, split = self.bounds(low, high, repeats)
        while len(bound):
            chosen = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            at = split[chosen]
            middle = np.searchsorted(self.keys, terms * len(self.ids) + at[:, None])
            here = self.keys[np.minimum(middle, len(self.keys) - 1)] == terms * len(self.ids) + at[:, None]
            score = (np.where(here, self.impacts[np.minimum(middle, len(self.keys) - 1)], 0) * repeats).sum(axis=1)
            docs, scores = np.append(docs, at), np.append(scores, score)
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            if len(scores) == k:
                least = max(int(scores[-1]), 1)
            sides = np.concatenate((low[chosen], middle + here)), np.concatenate((middle, high[chosen]))
            new_bound, new_split = self.bounds(*sides, repeats)
            rest, new = np.delete(np.arange(len(bound)), chosen), new_bound >= least
            rest = rest[bound[rest] >= least]
            low, high = np.concatenate((low[rest], sides[0][new])), np.concatenate((high[rest], sides[1][new]))
            bound, split = np.append(bound[rest], new_bound[new]), np.append(split[rest], new_split[new])
        above = scores > 0
        return self.ids[docs[above]], scores[above]
