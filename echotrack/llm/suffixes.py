"""Removing long strings that repeat anywhere in a corpus.

Every position of every text starts a suffix. Suffixes whose first ``length``
bytes are equal stand next to each other when all are sorted, and all but the
earliest of them start a repeat. The corpus is never sorted as a whole: its
suffixes are dealt into buckets, and one bucket at a time is sorted in memory.

The bucket of a suffix is chosen by the smallest hash among the short strings
in its first ``length`` bytes. Equal strings thus meet in one bucket, and so
do neighbouring suffixes, which share most of their text: a run of them is
sent as one fragment of little more than ``length`` bytes. Within a bucket,
suffixes are sorted by a 64-bit fingerprint of their first ``length`` bytes
instead of by those bytes, since only ties matter.

A fragment that occurs more than once in a task is sent from its earliest
place only, the others being known repeats. A passage that a third of all
documents share therefore adds a few fragments per task to its bucket.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.llm.fingerprints import BASE, BASE_INVERSE, BYTE_VALUES, U64, mixed, powers
from echotrack.llm.spans import cut_spans
from echotrack.llm.storage import saved

SEED_BYTES = 12  # length of the short strings that choose a bucket
PIECE_BYTES = 2_000_000  # text that is hashed at once
BUCKET_SUFFIXES = 1_000_000  # suffixes that a bucket holds on average


def remove_repeats(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller place of the
    same one. Returns (id, n_bytes, n_removed, removed, kept), see
    ``cut_spans``. Texts count as UTF-8 bytes; null texts are empty; texts
    shorter than ``length`` stay whole. Ids are integers. A row without an id
    is compared with nothing and stays whole. Rows that repeat an id are
    versions of one document: what is found at a place of one is cut from all,
    and equal strings at the same place of two versions are no repeat.
    """
    return cut_spans(documents, repeated_strings(documents, length, id_col, text_col), id_col, text_col)


def repeated_strings(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, size): byte spans covered by strings that start earlier as well; spans may overlap."""
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_SUFFIXES + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[int, int], tuple[int, int]] = {}
        for batch in batches:
            for pieces in _pieces(batch, length):
                yield from _deal(pieces, length, buckets, seen)

    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        return _sort_bucket([_unpack(p) for p in bucket["fragments"]], length)

    fragments = texts.mapInPandas(deal, "bucket long, fragments binary")
    return saved(fragments.groupBy("bucket").applyInPandas(sort, "id long, start long, size long"), "repeated-strings")


def _pieces(batch: pd.DataFrame, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(id, place, bytes) in groups of about PIECE_BYTES; a longer text comes in pieces that overlap by a string less a byte."""
    group, size = [], 0
    for number, text in zip(batch["id"], batch["text"], strict=True):
        data = (text or "").encode("utf-8", "surrogatepass")
        for place in range(0, len(data) - length + 1, PIECE_BYTES):
            group.append((number, place, data[place : place + PIECE_BYTES + length - 1]))
            size += len(group[-1][2])
            if size >= PIECE_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, U64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, size), powers(BASE_INVERSE, size)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any part follows, and the factors that make it independent of its place."""
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def _deal(pieces: list[tuple[int, int, bytes]], length: int, buckets: int, seen: dict) -> Iterator[pd.DataFrame]:
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sums, down = _sums(data)
    short = mixed((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * down[: len(data) - SEED_BYTES + 1])
    low = _sliding_min(short, length - SEED_BYTES + 1)

    sizes = np.array([len(p[2]) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    # Runs of suffixes of one piece with the same smallest hash: first suffix and number.
    new = np.concatenate(([True], low[1:] != low[:-1]))
    new[begin] = True
    starts = np.flatnonzero(new)
    owner = np.searchsorted(begin, starts, side="right") - 1
    last = begin[owner] + sizes[owner] - length + 1  # the suffixes behind it are too short
    counts = np.minimum(np.append(starts[1:], len(low)), last) - starts
    starts, owner, counts = starts[counts > 0], owner[counts > 0], counts[counts > 0]
    ids = np.array([p[0] for p in pieces], np.int64)[owner]
    places = np.array([p[1] for p in pieces], np.int64)[owner] + starts - begin[owner]
    ends = starts + counts + length - 1
    content = mixed((sums[ends] - sums[starts]) * down[starts])

    send, known = _first_places(ids, places, counts, content, seen)
    bucket = (mixed(low[starts], 1) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.concatenate(([True], np.diff(bucket[order]) != 0, [True])))
    rows = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        part = order[a:b]
        sent, repeats = part[send[part]], part[known[part]]
        if len(sent) or len(repeats):
            text = b"".join(data[starts[i] : ends[i]].tobytes() for i in sent)
            rows.append((bucket[part[0]], _pack([ids[sent], places[sent], counts[sent], ids[repeats], places[repeats], counts[repeats]], text)))
    if rows:
        yield pd.DataFrame(rows, columns=["bucket", "fragments"])


def _first_places(ids: np.ndarray, places: np.ndarray, counts: np.ndarray, content: np.ndarray, seen: dict) -> tuple[np.ndarray, np.ndarray]:
    """Which fragments to send, and which are known to repeat one that is sent.

    ``seen`` keeps, for fragments that a task met repeatedly, the earliest place sent so far.
    """
    order = np.lexsort((places, ids, counts, content))
    same = np.concatenate(([False], (np.diff(content[order]) == 0) & (np.diff(counts[order]) == 0)))
    send, known = np.ones(len(ids), bool), np.zeros(len(ids), bool)
    heads = np.flatnonzero(~same)
    head = order[np.repeat(heads, np.diff(np.append(heads, len(order))))]
    again = order[same]
    send[again] = False
    known[again] = (ids[again] != ids[head[same]]) | (places[again] != places[head[same]])
    repeated = {int(i) for i in head[same]}
    for i in repeated if not seen else order[heads]:
        key = int(content[i]), int(counts[i])
        place = int(ids[i]), int(places[i])
        earlier = seen.get(key)
        if earlier is None and int(i) in repeated or earlier is not None and place < earlier:
            seen[key] = place
        elif earlier is not None:
            send[i], known[i] = False, place != earlier
    return send, known


def _pack(columns: list[np.ndarray], text: bytes) -> bytes:
    head = struct.pack("<II", len(columns[0]), len(columns[3]))
    return zstandard.compress(head + b"".join(c.astype(np.int64).tobytes() for c in columns) + text, 1)


def _unpack(packed: bytes) -> tuple[list[np.ndarray], bytes]:
    content = zstandard.decompress(packed)
    sent, repeats = struct.unpack_from("<II", content)
    columns, at = [], 8
    for size in (sent, sent, sent, repeats, repeats, repeats):
        columns.append(np.frombuffer(content, np.int64, size, at))
        at += 8 * size
    return columns, content[at:]


def _sort_bucket(parts: list[tuple[list[np.ndarray], bytes]], length: int) -> pd.DataFrame:
    """The repeats of one bucket, from its fragments and the repeats already known."""
    ids, places, counts, *known = (np.concatenate([p[0][i] for p in parts]) for i in range(6))
    data = np.frombuffer(b"".join(p[1] for p in parts), np.uint8)
    found = [(known[0], known[1], known[2])]
    if len(ids):
        sizes = counts + length - 1
        begin = np.cumsum(sizes) - sizes
        order = np.lexsort((places, ids))
        twice = np.concatenate(([False], (np.diff(ids[order]) == 0) & (np.diff(places[order]) == 0)))
        order = order[~twice]
        ids, places, counts, begin = ids[order], places[order], counts[order], begin[order]
        # All suffixes, from the earliest document and place to the last.
        first = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(ids)), counts)
        at = np.arange(len(owner)) - first[owner] + begin[owner]
        sums, down = _sums(data)
        repeat = _later_ties(mixed((sums[at + length] - sums[at]) * down[at]))
        # Runs of repeats within a fragment.
        edge = np.flatnonzero(repeat & np.concatenate(([True], ~repeat[:-1] | (owner[1:] != owner[:-1]))))
        stop = np.flatnonzero(repeat & np.concatenate((~repeat[1:] | (owner[1:] != owner[:-1]), [True])))
        found.append((ids[owner[edge]], places[owner[edge]] + edge - first[owner[edge]], stop - edge + 1))
    start_counts = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pd.DataFrame({"id": start_counts[0], "start": start_counts[1], "size": start_counts[2] + length - 1})


def _later_ties(values: np.ndarray) -> np.ndarray:
    """Which values also occur earlier in the array."""
    bits = U64(int(len(values)).bit_length())
    numbers = np.arange(len(values), dtype=U64)
    # One sort of plain integers: the leading bits of the value, then its place.
    order = np.sort((values >> bits << bits) | numbers)
    close = np.diff(order >> bits) == 0
    tied = np.concatenate((close, [False])) | np.concatenate(([False], close))
    places = np.sort((order[tied] & ((U64(1) << bits) - U64(1))).astype(np.int64))
    full = np.argsort(values[places], kind="stable")
    same = np.concatenate(([False], np.diff(values[places][full]) == 0))[: len(full)]
    out = np.zeros(len(values), bool)
    out[places[full[same]]] = True
    return out
