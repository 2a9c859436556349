"""Sketch-based jobs keep their stated error bounds."""

import random

from echotrack.functions.analyzer import segment_words
from echotrack.operators import sketch as S


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    vocab = [f"v{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    pairs, posts = [], {}
    for term in ["hot", "cold"]:
        n_posts = 3000 if term == "hot" else 200
        posts[term] = n_posts
        for _ in range(n_posts):
            for w in set(rng.choices(vocab, weights, k=12)):
                pairs.append((term, w))
    pdf = spark.createDataFrame(pairs, "word STRING, neighbour STRING").repartition(6)
    post_df = spark.createDataFrame(list(posts.items()), "word STRING, posts BIGINT")
    got = {(r.word, r.neighbour): r["count"] for r in S.heavy_hitters(pdf, post_df).collect()}
    exact = {}
    for p in pairs:
        exact[p] = exact.get(p, 0) + 1
    for (term, w), c in exact.items():
        n = posts[term]
        if c >= 0.02 * n:
            assert (term, w) in got
        if c < 0.01 * n:
            assert (term, w) not in got
        if (term, w) in got:
            assert c <= got[(term, w)] <= c + 0.005 * n


def test_approx_distinct_within_ten_percent(spark):
    rows = [("a", f"p{i % 900}") for i in range(5000)] + [("b", "p1"), ("b", "p2")]
    df = spark.createDataFrame(rows, "word STRING, place STRING")
    got = {r.word: r.places for r in S.approx_distinct(df, "word", "place", "places").collect()}
    assert abs(got["a"] - 900) <= 90 and got["b"] == 2


def test_word_boundary_tokens():
    # UAX #29 keeps apostrophes and numbers with separators inside a word
    assert segment_words("Don't stop 1,000 U.S. rain, #Rain 日本") == ["don't", "stop", "1,000", "u.s", "rain", "日", "本"]
    assert segment_words(None) is None


def test_analyzer_tokens_column(spark):
    from echotrack.functions.analyzer import analyzer_tokens

    df = spark.createDataFrame([("hail-snow o'clock",)], "t STRING")
    assert df.select(analyzer_tokens("t").alias("x")).first().x == ["hail", "snow", "o'clock"]
