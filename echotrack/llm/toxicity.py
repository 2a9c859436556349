"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say whether a document is toxic, not which of its words are. Words that
toxic documents hold far more often than others form a lexicon; in toxic
documents they are labelled as toxic, everything else is not. On these
labelled tokens the random field learns how strongly each lexicon word, a word
outside the lexicon and each change between the two tags speaks for a toxic
tag. Forward-backward marginals then give every token its probability. The
score of a document comes from the largest and the summed marginal, calibrated
on the labels by a logistic regression.

A chain is a stretch of text around lexicon words. It ends where GAP words in a
row are outside the lexicon, since tags that far apart do not affect each
other.

The model is fitted on a bounded sample of labelled documents; all documents
are scored, with their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import IS_PUNCTUATION, grouped, words_of
from echotrack.llm.storage import saved

GAP = 8
EDGE = 2  # words outside the lexicon kept at either end of a chain
MIN_ODDS, MIN_Z = 4.0, 4.0


@dataclass
class Model:
    lexicon: np.ndarray  # sorted hashes of the lexicon words
    emission: np.ndarray  # weight of the toxic tag for an unknown word, then for each lexicon word
    change: np.ndarray  # weights of tag changes, [from, to]
    weights: np.ndarray  # of 1, the largest marginal and the log of the summed ones


def fit(labelled: DataFrame, max_documents: int = 20_000, max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Fits the model on about ``max_documents`` labelled documents of at most ``max_chars`` characters.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without a text or label are not used. Without any toxic or any clean
    document the lexicon is empty and all documents get the same score.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) <= max_chars))
    share = int(min(1.0, max_documents / max(1, usable.count())) * 1_000_000)
    drawn = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share)
    rows = drawn.select(F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic"))
    sample = saved(rows.mapInPandas(_hashed, "words array<long>, toxic boolean"), "toxicity-sample")
    lexicon = _lexicon(sample)

    def found_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[ids.tolist() for ids, _ in _chains(words.view(np.uint64), lexicon)] for words in batch["words"]]
            yield pd.DataFrame({"chains": found, "toxic": batch["toxic"]})

    # only the chains leave the tasks, a small part of the words
    documents = sample.mapInPandas(found_chains, "chains array<array<int>>, toxic boolean").toArrow()
    labels = np.array(documents["toxic"].to_pylist(), bool)
    chains, tags, owners = [], [], []
    for i, found in enumerate(documents["chains"].to_pylist()):
        for ids in map(np.array, found):
            chains.append(ids)
            tags.append((ids > 0) & labels[i])
            owners.append(i)
    model = Model(lexicon, np.zeros(len(lexicon) + 1), np.zeros((2, 2)), np.zeros(3))
    if chains:
        _fit_field(model, chains, tags)
    features = _features(model, chains, np.array(owners, int), len(labels))
    model.weights = _fit_logistic(features, labels)
    return model


def scorer(model: Model):
    """A function of a text column that gives its ``score`` and ``toxic_spans`` (see :func:`score`)."""
    schema = "score double, toxic_spans array<struct<start: int, length: int, probability: double>>"

    @F.pandas_udf(schema)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _score(model, texts)

    return scored


def score(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``toxic_spans``, replacing columns of these names.

    Spans are (start, length, probability) of words whose marginal is at least
    one half, in characters counted from 0. A null or empty text has no spans
    and the score of a document without lexicon words.
    """
    result = documents.withColumn("_scored", scorer(model)(F.col(text_col)))
    return result.withColumn("score", F.col("_scored.score")).withColumn("toxic_spans", F.col("_scored.toxic_spans")).drop("_scored")


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [hashes.view(np.int64) for hashes, _, _ in _documents(batch["text"])]
        yield pd.DataFrame({"words": words, "toxic": batch["toxic"].to_numpy(bool)})


def _documents(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Word hashes, their (start, end) bytes and the encoded text of every document."""
    for group in grouped(texts):
        words = words_of(group, IS_PUNCTUATION)
        for i, text in enumerate(group):
            part = slice(words.bounds[i], words.bounds[i + 1])
            yield words.hashes[part], np.stack([words.starts[part], words.ends[part]], axis=1) - words.offsets[i], text


def _lexicon(sample: DataFrame) -> np.ndarray:
    """Words whose share among toxic documents is far above that among clean ones."""
    toxic, clean = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    words = sample.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("c1"), F.count_if(~F.col("toxic")).alias("c0"))
    p1, p0, p = F.col("c1") / toxic, F.col("c0") / clean, (F.col("c1") + F.col("c0")) / (toxic + clean)
    z = (p1 - p0) / F.sqrt(p * (1 - p) * (1 / toxic + 1 / clean) + 1e-12)
    telling = counts.where((p1 >= MIN_ODDS * (F.col("c0") + 0.5) / clean) & (z >= MIN_Z) & (F.col("c1") >= 3))
    return np.sort(telling.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def _chains(hashes: np.ndarray, lexicon: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Chains of a document as (word numbers in the lexicon from 1, 0 outside it; place of the first word)."""
    if not len(lexicon) or not len(hashes):
        return
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    ids = np.where(lexicon[at] == hashes, at + 1, 0)
    hits = np.flatnonzero(ids)
    if not len(hits):
        return
    cuts = np.flatnonzero(np.diff(hits) > GAP) + 1
    for part in np.split(hits, cuts):
        first = max(0, part[0] - EDGE)
        yield ids[first : part[-1] + EDGE + 1], first


def _marginals(model: Model, chains: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Probability of the toxic tag for every word, and the expected number of each tag change."""
    out, changes = [np.zeros(0)] * len(chains), np.zeros((len(chains), 2, 2))
    lengths = np.array([len(c) for c in chains])
    step = np.exp(model.change)
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        ids = np.stack([chains[r] for r in rows])
        local = np.stack([np.ones(ids.shape), np.exp(model.emission[ids])], axis=2)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, size):
            ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            back[:, t] = (local[:, t + 1] * back[:, t + 1]) @ step.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        both = ahead * back
        toxic = both[:, :, 1] / both.sum(axis=2)
        for r, values in zip(rows, toxic, strict=True):
            out[r] = values
        if size > 1:
            pair = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :]
            changes[rows] = (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=1)
    return out, changes


def _fit_field(model: Model, chains: list[np.ndarray], tags: list[np.ndarray], rounds: int = 150, rate: float = 0.1) -> None:
    """Gradient ascent (Adam) on the penalised log-likelihood of the tags; equal chains are fitted once with their count."""
    seen: dict[tuple[bytes, bytes], int] = {}
    for chain, tag in zip(chains, tags, strict=True):
        key = chain.astype(np.int32).tobytes(), tag.tobytes()
        seen[key] = seen.get(key, 0) + 1
    chains = [np.frombuffer(k[0], np.int32) for k in seen]
    tags = [np.frombuffer(k[1], bool).astype(int) for k in seen]
    count = np.array(list(seen.values()), float)
    flat, repeat = np.concatenate(chains), np.repeat(count, [len(c) for c in chains])
    known = np.bincount(flat, repeat * np.concatenate(tags), len(model.emission))
    moves = np.zeros((2, 2))
    for tag, n in zip(tags, count, strict=True):
        np.add.at(moves, (tag[:-1], tag[1:]), n)
    size, first, second = len(known), 0.0, 0.0
    for i in range(1, rounds + 1):
        marginals, changes = _marginals(model, chains)
        expected = np.bincount(flat, repeat * np.concatenate(marginals), size)
        gradient = np.concatenate([known - expected - model.emission, (moves - np.tensordot(count, changes, 1) - model.change).ravel()])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        step = rate * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-9)
        model.emission, model.change = model.emission + step[:size], model.change + step[size:].reshape(2, 2)


def _features(model: Model, chains: list[np.ndarray], owners: np.ndarray, documents: int) -> np.ndarray:
    out = np.zeros((documents, 3))
    out[:, 0] = 1.0
    for owner, values in zip(owners, _marginals(model, chains)[0], strict=True):
        out[owner, 1] = max(out[owner, 1], values.max())
        out[owner, 2] += values.sum()
    out[:, 2] = np.log1p(out[:, 2])
    return out


def _fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (labels - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _score(model: Model, texts: pd.Series) -> pd.DataFrame:
    chains, owners, places = [], [], []
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for i, (hashes, bytes_at, text) in enumerate(_documents(texts)):
        for ids, first in _chains(hashes, model.lexicon):
            chains.append(ids)
            owners.append(i)
            places.append((bytes_at[first : first + len(ids)], text))
    for owner, values, (at, text) in zip(owners, _marginals(model, chains)[0], places, strict=True):
        for k in np.flatnonzero(values >= 0.5):
            start, end = at[k]
            begin = len(text[:start].decode("utf-8", "surrogatepass"))
            length = len(text[start:end].decode("utf-8", "surrogatepass"))
            spans[owner].append({"start": begin, "length": length, "probability": float(values[k])})
    features = _features(model, chains, np.array(owners, int), len(texts))
    return pd.DataFrame({"score": 1 / (1 + np.exp(-features @ model.weights)), "toxic_spans": spans})
