"""Spelling variants and ranked search against plain Python versions, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from echotrack.llm import ranked, spelling

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "zö", "ven", "dom"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    found = ("".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 4, 4]))) for _ in range(words))
    return " ".join(w.capitalize() if rng.random() < 0.1 else w[1:] if rng.random() < 0.1 else w for w in found)


@pytest.fixture(scope="module")
def texts():
    odd = {1: None, 2: "", 3: " .,! ", 4: "One", 5: prose(5, 3000), 6: prose(6, 50), 7: prose(6, 50), 8: "ÉCOLE École école " * 3,
           9: "zebrastone " * 40 + "zebraston " * 10 + "zebrasto " * 2}
    return odd | {i: prose(i, 60) for i in range(20, 50)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3).cache()


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20_000, 10])
def test_spelling_variants(documents, texts, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    n = Counter(w for t in texts.values() for w in re.findall("[a-zÀ-ÿ]{5,}", lowered(t)))
    n = {w: c for w, c in n.items() if c >= 2}
    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min((v for v in near_w if n[v] >= 3 * n[w]), key=lambda v: (-n[v], v), default=None) for w, near_w in others.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_variants(documents, min_letters=5, ratio=3).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n[w], len(others[w]), form[w] and n[form[w]]) for w in n}
    assert len(got) == len(n) and any(root(w) != (form[w] or w) for w in n)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_top_documents(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", 300)
    monkeypatch.setattr(ranked, "AT_ONCE", 3)
    monkeypatch.setattr(ranked, "ITEM_BYTES", 200)
    items = {1: prose(30, 40), 2: "one, ONE two", 3: None, 4: "", 5: "unknown", 6: prose(6, 50), 7: "école École"}
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t)) for i, t in texts.items()}
    size, total = sum(1 for t in terms.values() if t), sum(map(len, terms.values()))
    counts = {i: Counter(t) for i, t in terms.items()}
    want = set()
    for item, text in items.items():
        scores = Counter()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)):
            weight = math.floor(1000 * math.log((2 * size + 2) / (2 * sum(1 for c in counts.values() if term in c) + 1)))
            for i, c in counts.items():
                if c[term]:
                    scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * (75 + 25 * len(terms[i]) * size // total)))
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:5]
        want |= {(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = ranked.top_documents(documents, benchmark, k=5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert ranked.top_documents(documents.limit(0), benchmark).count() == 0
    assert ranked.top_documents(documents, benchmark.limit(0)).count() == 0


def test_search_of_rows_without_id(spark):
    rows = [(None, "alpha beta"), (1, "alpha"), (1, "alpha alpha"), (2, "gamma"), (3, "delta delta"), (4, None)]
    items = spark.createDataFrame([("a", "alpha"), (None, "gamma"), ("a", "beta")], "item_id string, text string")
    got = ranked.top_documents(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.item_id, r["rank"], r.doc_id) for r in got} == {("a", 1, 1), ("a", 2, 1), (None, 1, 2)}
