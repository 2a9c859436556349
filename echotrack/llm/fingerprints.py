"""Hashes of words and shingles for many texts at once, computed with numpy.

Texts are joined to one array of bytes and hashed in a few passes over it, so
the cost per text is small however many or long they are. Hashes have 64 bits
and depend on the words alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

U64 = np.uint64
# Texts are hashed in groups of about this many bytes, which bounds memory whatever the size of a batch.
GROUP_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = values + U64((seed * BASE + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mixed(np.arange(256, dtype=U64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A to Z
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All ASCII characters but letters and digits; bytes of other characters belong to words.
IS_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Words(NamedTuple):
    """The words of a group of texts that stand one after the other, a byte apart."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # first byte of each text


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 ** 64."""
    out = np.full(count, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


def grouped(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in order, in groups of about GROUP_BYTES; null becomes empty."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        group.append(data)
        size += len(data)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def words_of(texts: list[bytes], separators: np.ndarray = IS_SPACE) -> Words:
    """All words of the texts, with A to Z lower-cased; by default runs without ASCII white space."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = separators[data]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; of the whole sequence where it is shorter; none without words."""
    size = min(n, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, U64)
    for i in range(size):
        total = total * U64(BASE) + hashes[i : len(hashes) - size + 1 + i]
    return mixed(total)


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for group in grouped(texts):
        hashes, _, _, bounds, _ = words_of(group)
        for i in range(len(group)):
            found = np.sort(shingles(hashes[bounds[i] : bounds[i + 1]], n))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
