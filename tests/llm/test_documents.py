"""Document operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from echotrack.llm import decontaminate, exact, mixing, passages, setjoin, suffixes, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zö") for b in ("n", "rt", "s", "vel", "dom")]
SCHEMA = "doc_id long, text string, source string, size string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd texts: null, empty, blank, one word, very long."""
    base, shared = prose(1, 300), prose(2, 60)
    found = {1: base, 2: base, 3: base, 4: base.replace("\n", " ", 1) + " end", 5: " ".join(base.split()[:280]), 6: prose(3, 80) + " " + shared,
             7: shared + " " + prose(4, 90), 8: None, 9: "", 10: " \n\t ", 11: "One", 12: "one", 13: prose(5, 40_000), 14: "two words",
             15: shared + "\n" + shared, 16: "é" * 150, 17: "é" * 151}
    return found | {i: prose(i, 50) for i in range(20, 30)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def test_exact_duplicates(documents, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    rows = exact.exact_duplicates(documents, block_bytes=64).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "b" * 20), (2, "b" * 20)], "doc_id long, text string")
    got = exact.exact_duplicates(rows, block_bytes=8)
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in got.collect()) == [
        (0, 1, True), (0, 3, False), (1, 3, False), (1, 3, True), (2, 2, False), (2, 2, True)]
    assert exact.exact_duplicates(rows.limit(0)).count() == 0


def test_one_of_equal_texts_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "d"), (2, "e"), (None, None), (None, ""), (3, "f"), (4, "f")]
    left = exact.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in left) == [("", 0), ("a", 1), ("b", 0), ("c", 0), ("d", 2), ("e", 2), ("f", 4)]


def test_texts_are_shuffled_once_to_drop_copies(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "4k")  # less than the table of copies takes
    try:
        documents = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id div 2) as text")
        left = exact.keep_one(documents)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1
        assert sorted(r.doc_id for r in left.collect()) == list(range(1, 2000, 2))
    finally:
        spark.conf.set(threshold, before)


def test_repeated_strings_are_cut(documents, texts):
    seen = set()
    got = {r.doc_id: r for r in suffixes.remove_repeats(documents, 100).collect()}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                cut[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        assert bytes(got[i].kept) == bytes(b for b, c in zip(data, cut) if not c)
        assert got[i].n_removed == sum(cut) == sum(r["size"] for r in got[i].removed)


@pytest.mark.parametrize("percent", [90, 60])
def test_similar_documents(documents, texts, percent):
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := words_of(t)) else set() for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.similar_documents(documents, percent=percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_segments_always_outnumber_differences():
    for percent in (50, 80, 90):
        for size in range(1, 400):
            band = setjoin.bands_of(size, percent)[0]
            low, high = setjoin.band_limits(percent, band)
            largest = size * 100 // percent
            assert low <= size <= high and setjoin.bands_of(largest, percent)[0] - band in (0, 1)
            exact_segments, loose = setjoin.allocate(percent, band)
            assert exact_segments + 2 * loose > (100 - percent) * (size + largest) // (100 + percent)


def test_repeated_passages(documents, texts):
    rows = passages.repeated_passages(documents).collect()
    assert {2, 3, 7, 15} <= {r.doc_id for r in rows} <= {2, 3, 4, 5, 7, 15}
    assert all((r.keep_id, r.keep_start) < (r.doc_id, r.start) for r in rows)


def test_benchmark_items_are_found(spark, documents, texts):
    items = {1: " ".join(prose(2, 60).split()[5:40]), 2: prose(99, 30), 3: None, 4: "", 5: prose(21, 50)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(documents, benchmark).collect()}
    assert got == {(6, 1), (7, 1), (15, 1), (21, 5)}
    left = decontaminate.drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns and left.count() == len(texts) - 4


def test_short_benchmark_items_are_found(spark):
    rows = [(1, "We asked: who wrote Hamlet? He said: Paris, Paris."), (2, "paris"), (3, "Who wrote it, Hamlet or he?"), (None, "In Paris")]
    items = [(1, "Who wrote Hamlet?"), (2, "Paris"), (3, "Hamlet who wrote"), (4, "he said paris paris")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 2, 3, 1.0), (1, 2, 7, 1, 1.0), (1, 4, 5, 4, 1.0), (2, 2, 0, 1, 1.0), (None, 2, 1, 1, 1.0)}


def test_clean_texts_stay_whatever_their_id(spark):
    item = prose(50, 20)
    rows = [(None, prose(51, 30) + " " + item), (None, prose(52, 30)), (None, None), (1, item), (1, prose(53, 30)), (2, item)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontaminate.drop_contaminated(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[2], rows[4]}


def test_water_filling(spark):
    rows = [("a", 100, 5.0), ("b", 1000, 2.0), (None, 1000, 1.0), ("d", 0, 1.0), ("e", 50, None)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.fill_targets(sources, 2100, 3.0).collect()}
    assert got == {"a": 300.0, "b": 1200.0, None: 600.0, "d": 0.0, "e": 0.0}
    assert {r.target for r in mixing.fill_targets(sources, 1e9, 2.0).collect()} == {200.0, 2000.0, 0.0}


def test_mix_meets_its_targets(spark, documents):
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix(documents, weights).cache()
    sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - (r.target or 0)) <= 2 for r in sums if r.source != "s2")
    assert mixed.where("taken > 3 * size").isEmpty() and mixed.count() == documents.count()
    again = mixing.mix(documents.repartition(5), weights)
    assert mixed.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).isEmpty()
    words = mixing.repeated_rows(mixed).agg(F.sum(mixing.word_count("text"))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_mix_of_whole_texts(spark):
    rows = [(None if i % 2 else i, prose(i, 20 + i), "ab"[i % 3 > 0]) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix(documents, weights, whole_texts=True).cache()
    assert {r.text for r in mixing.repeated_rows(mixed).collect()} <= {text for _, text, _ in rows}
    sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("longest")).collect()
    assert all(abs(r.taken - r.target) <= r.longest / 2 for r in sums)


def test_toxicity_on_held_out_documents(spark):
    # Made-up labels: documents with one of two invented insults are toxic.
    rows = [(i, prose(i, 40) + (" You blarg, " if i % 4 == 0 else " snorp! " if i % 4 == 1 else " you ") + prose(-i, 30), int(i % 4 < 2)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 300"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], labelled.schema)
    scored = toxicity.score(labelled.where("doc_id >= 300").union(odd), model).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    spans = {r.text[s["start"] : s["start"] + s["length"]] for r in scored for s in r.toxic_spans}
    assert spans == {"blarg", "snorp"}
    empty = toxicity.fit(labelled.limit(0))
    assert toxicity.score(odd, empty).where("score between 0 and 1").count() == 2


def test_items_without_their_first_or_last_words_are_found(spark):
    item = [f"word{i}" for i in range(14)]
    rows = [(1, " ".join(item[2:])), (2, " ".join(item[:-2])), (3, " ".join(item[3:]))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, radius=30)
    assert {(r.doc_id, r.similarity) for r in found.collect()} == {(1, 0.8), (2, 0.8)}
