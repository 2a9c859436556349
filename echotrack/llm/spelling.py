"""Grouping spelling variants: words one edit apart, and the frequent word that each rare one stands for.

Every word has a vector that counts its letters. One inserted or deleted letter
changes the vector by 1, a replaced one by 2, so near words are found by range
searches in k-d trees over the vectors, one tree for each word length. Each
word searches the trees of its own length and of the lengths beside it, skips
all boxes that are too far away, and compares the order of letters only with
the words that are left.

A vector is held as bits: bit (j, d) says that the word has more than j letters
of kind d. Letters are dealt over ``KINDS`` kinds, and more than ``LEVELS``
letters of a kind count as that many. Both can only bring vectors closer, so no
near word is missed. The box around the words of a node is then two bit sets,
the bits that all of them have and the bits that any has.

The upper part of each tree is fitted on a bounded sample and deals the words
into cells; each cell is searched in a task of its own. A word is stored in one
cell, and is looked up in all cells whose box is near enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.llm.storage import saved

LETTERS = "[A-Za-zÀ-ÿ]"
KINDS, LEVELS = 32, 2  # 64 bits in all
LEAF_WORDS = 16
CELL_WORDS = 20_000
SAMPLE_WORDS = 100_000  # words that the upper parts of all trees are fitted on
COUNTED_AT_ONCE = 500_000  # distinct words that a task holds while it counts
PAIRS_AT_ONCE = 1_000_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
NEAR_SCHEMA = "word string, n long, n_near long, near_n long, near string"


def count_words(documents: DataFrame, min_letters: int = 7, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of at least ``min_letters`` letters occurs, with A to Z lower-cased."""
    runs = re.compile(f"{LETTERS}{{{min_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text or ""))
                if len(found) >= COUNTED_AT_ONCE:
                    yield _lowered(found)
                    found = Counter()
        if found:
            yield _lowered(found)

    counts = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _lowered(found: Counter) -> pd.DataFrame:
    words = [w.encode("latin-1").translate(LOWER).decode("latin-1") for w in found]
    return pd.DataFrame({"word": words, "n": list(found.values())})


def spelling_variants(documents: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    Words are near if they differ by one inserted, deleted or replaced letter;
    ``n_near`` counts a word's near words. Its form is the near word that occurs
    most often (of equal ones the smallest), if that is at least ``ratio`` times
    as often as the word itself. The root is reached by following forms; a word
    without a form is its own root. ``ratio`` must be above 1. Null and empty
    texts hold no words.
    """
    words = saved(count_words(documents, min_letters, text_col).where(F.col("n") >= min_count), "word-counts")
    near = near_words(words)
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))
    near = saved(near.select("word", "n_near", form.alias("form"), F.when(form.isNotNull(), F.col("near_n")).alias("form_n")), "near-words")
    forms = near.where("form is not null").select("word", F.col("form").alias("root"))
    out = words.join(near, "word", "left").join(_roots(saved(forms, "forms")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows all chains of (word, root) at once; every turn doubles the steps taken.

    Each form is more frequent than the word before it, so chains are short and never close.
    """
    while True:
        onward = forms.select(F.col("word").alias("via"), F.col("root").alias("next"))
        if forms.join(onward, F.col("root") == F.col("via"), "left_semi").isEmpty():
            return forms
        forms = saved(forms.join(onward, F.col("root") == F.col("via"), "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for every word of (word, n) with a near word: their number and the most frequent one."""
    lengths = words.groupBy(F.length("word").alias("length")).count().collect()  # one row for each length
    total = max(sum(r["count"] for r in lengths), 1)
    share = min(1.0, SAMPLE_WORDS / total)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share * 1_000_000).select("word").limit(2 * SAMPLE_WORDS).toPandas()["word"]
    trees = {}
    for length, part in sample.groupby(sample.str.len()):
        trees[int(length)] = Tree.of(vectors(letters_of(part, int(length))), max(int(CELL_WORDS * share), 1))
    for r in lengths:
        trees.setdefault(r["length"], Tree.of(np.zeros(0, np.uint64), 1))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                seen = vectors(letters_of(part["word"], length))
                for other in {length - 1, length, length + 1} & trees.keys():
                    row, cell = trees[other].cells(seen, other - length)
                    home = trees[other].home(seen)[row] == cell if other == length else np.zeros(len(row), bool)
                    yield part.iloc[row].assign(length=other, cell=cell, home=home)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        home = cell[cell["home"]].sort_values("word")
        if home.empty:
            return home[["word", "n"]].assign(n_near=0, near_n=0, near="")
        length, n = int(cell["length"].iloc[0]), home["n"].to_numpy()
        letters = letters_of(home["word"], length)
        seen, stored_bytes = vectors(letters), packed(letters)
        tree = Tree.of(seen, LEAF_WORDS).shrunk(seen)
        out = []
        for own, part in cell.groupby(cell["word"].str.len()):
            asked = letters_of(part["word"], own)
            asked_bytes = packed(asked)
            count, best = np.zeros(len(part), np.int64), np.full(len(part), -1)
            for query, found in tree.near(vectors(asked), seen, length - own):
                if own == length:  # a cheap test first
                    few = few_replaced(asked_bytes[query], stored_bytes[found])
                    query, found = query[few], found[few]
                same = one_edit(asked[query], letters[found])
                query, found = query[same], found[same]
                count += np.bincount(query, minlength=len(part))
                order = np.lexsort((-found, n[found]))  # words are in order, so the last one is the most frequent and smallest
                query, found = query[order], found[order]
                last = len(query) - 1 - np.unique(query[::-1], return_index=True)[1]
                query, found = query[last], found[last]
                better = (best[query] < 0) | (n[found] > n[best[query]]) | ((n[found] == n[best[query]]) & (found < best[query]))
                best[query[better]] = found[better]
            any_near = count > 0
            best = best[any_near]
            out.append(part[["word", "n"]][any_near].assign(n_near=count[any_near], near_n=n[best], near=home["word"].to_numpy()[best]))
        return pd.concat(out)

    dealt = words.mapInPandas(deal, "word string, n long, length int, cell int, home boolean")
    # Cells are small but take long to search, so they are not merged into a few tasks.
    cells = max(sum(int((tree.bit < 0).sum()) for tree in trees.values()), 1)
    found = dealt.repartition(cells, "length", "cell").groupBy("length", "cell").applyInPandas(search, NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best).select("word", "n", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def letters_of(words: pd.Series, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return words.to_numpy().astype(f"U{length}").view(np.uint32).reshape(len(words), length)


def vectors(letters: np.ndarray) -> np.ndarray:
    """The letter counts of each row, as bits."""
    counts = np.zeros((len(letters), KINDS), np.uint8)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, column % KINDS] += 1
    return np.packbits(counts[:, None] > np.arange(LEVELS)[:, None], axis=2).reshape(len(letters), -1).view(np.uint64)[:, 0]


def _bits(seen: np.ndarray) -> np.ndarray:
    return np.unpackbits(seen.view(np.uint8).reshape(len(seen), 8), axis=1).astype(bool)


def packed(letters: np.ndarray) -> np.ndarray:
    """The low bytes of each row of letters, eight to a number."""
    padded = np.zeros((len(letters), -(-letters.shape[1] // 8) * 8), np.uint8)
    padded[:, : letters.shape[1]] = letters % 256
    return padded.view(np.uint64)


def few_replaced(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether packed words of one length differ in at most one byte; some that differ in more letters pass."""
    count = np.zeros(len(one), np.uint8)
    for a, b in zip(one.T, other.T, strict=True):
        changed = a ^ b
        for shift in (4, 2, 1):
            changed |= changed >> np.uint64(shift)
        count += np.bitwise_count(changed & np.uint64(0x0101010101010101))
    return count <= 1


def one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by exactly one replaced, inserted or deleted letter."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    if one.shape[1] > other.shape[1]:
        one, other = other, one
    length = one.shape[1]
    ahead, behind = one != other[:, :length], one != other[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    last = np.where(behind.any(axis=1), length - 1 - behind[:, ::-1].argmax(axis=1), -1)
    return last < first


def _near(has: np.ndarray, may_have: np.ndarray, asked: np.ndarray, longer: int) -> np.ndarray:
    """Whether a vector with all bits of ``has`` and none beyond ``may_have`` can be one edit from the one asked for."""
    return (np.bitwise_count(has & ~asked) <= (longer >= 0)) & (np.bitwise_count(asked & ~may_have) <= (longer <= 0))


class Tree(NamedTuple):
    """A k-d tree; each inner node is split by whether a word has more than so many letters of one kind."""

    bit: np.ndarray  # the bit that an inner node is split by, -1 for leaves
    child: np.ndarray  # its left child, without the bit; the right one follows
    all_have: np.ndarray  # box: the bits of all words below a node, and of any
    any_has: np.ndarray
    start: np.ndarray  # words order[start] to order[end - 1] are below a node
    end: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, seen: np.ndarray, leaf: int) -> Tree:
        """A tree whose leaves hold at most ``leaf`` words, or words with equal vectors.

        The box of a node follows from the splits above it alone, so it also
        holds for words that the tree was not fitted on.
        """
        bits = _bits(seen)
        order = np.arange(len(seen))
        nodes = [[-1, -1, np.uint64(0), np.uint64(2**64 - 1), 0, len(seen)]]
        for node in nodes:  # grows while it is read
            _, _, lowest, highest, start, end = node
            if end - start <= leaf:
                continue
            part = order[start:end]
            ones = bits[part].sum(axis=0)
            bit = int(np.abs(2 * ones - len(part)).argmin())
            if ones[bit] in (0, len(part)):
                continue
            has = bits[part, bit]
            order[start:end] = np.concatenate((part[~has], part[has]))
            middle = start + int((~has).sum())
            mask = np.packbits(np.arange(KINDS * LEVELS) == bit).view(np.uint64)[0]
            node[:2] = bit, len(nodes)
            nodes.append([-1, -1, lowest, highest & ~mask, start, middle])
            nodes.append([-1, -1, lowest | mask, highest, middle, end])
        bit, child, lowest, highest, start, end = zip(*nodes, strict=True)
        return cls(np.array(bit), np.array(child), np.array(lowest), np.array(highest), np.array(start), np.array(end), order)

    def shrunk(self, seen: np.ndarray) -> Tree:
        """The tree with boxes that fit the words it was made of, and no others."""
        if not len(seen):
            return self
        held = np.append(seen[self.order], seen[:1])
        edges = np.stack([self.start, self.end], axis=1).ravel()
        return self._replace(all_have=np.bitwise_and.reduceat(held, edges)[::2], any_has=np.bitwise_or.reduceat(held, edges)[::2])

    def home(self, seen: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        bits = _bits(seen)
        node = np.zeros(len(seen), np.int64)
        while (inner := np.flatnonzero(self.bit[node] >= 0)).size:
            node[inner] = self.child[node[inner]] + bits[inner, self.bit[node[inner]]]
        return node

    def cells(self, seen: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for all leaves whose box may hold a near word that is longer by so many letters."""
        row, node = np.arange(len(seen)), np.zeros(len(seen), np.int64)
        rows, leaves = [], []
        while len(row):
            near = _near(self.all_have[node], self.any_has[node], seen[row], longer)
            row, node = row[near], node[near]
            leaf = self.bit[node] < 0
            rows.append(row[leaf])
            leaves.append(node[leaf])
            row, node = np.tile(row[~leaf], 2), np.concatenate((self.child[node[~leaf]], self.child[node[~leaf]] + 1))
        return np.concatenate([row, *rows]), np.concatenate([node, *leaves])

    def near(self, asked: np.ndarray, seen: np.ndarray, longer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row of ``asked``, row of ``seen``) for all pairs of vectors near enough, in parts."""
        for first in range(0, len(asked), 2000):
            row, leaf = self.cells(asked[first : first + 2000], longer)
            row += first
            sizes = self.end[leaf] - self.start[leaf]
            parts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS_AT_ONCE, sizes.sum(), PAIRS_AT_ONCE))
            for part in np.split(np.arange(len(leaf)), parts):
                n = sizes[part]
                query = np.repeat(row[part], n)
                found = self.order[np.arange(n.sum()) + np.repeat(self.start[leaf[part]] - np.cumsum(n) + n, n)]
                close = _near(seen[found], seen[found], asked[query], longer)
                yield query[close], found[close]
