"""Rankings of whole groups equal a plain sort, however rows are dealt over tasks."""

import random

from pyspark.sql import functions as F

from echotrack.operators import rank as R


def test_numbered_equals_a_plain_sort(spark):
    rng = random.Random(7)
    # Made-up counts with many ties; one word holds most of the rows, and one has no name.
    rows = [(rng.choice(["hot"] * 8 + ["cold", None]), f"k{i}", rng.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, key string, count long").repartition(5)
    want, seen = set(), {}
    for word, key, count in sorted(rows, key=lambda r: (-r[2], [-ord(c) for c in r[1]] + [0])):
        seen[word] = seen.get(word, 0) + 1
        want.add((word, key, count, seen[word]))
    got = R.numbered(df, ["word"], [F.desc("count"), F.desc("key")])
    assert {tuple(r) for r in got.collect()} == want and got.columns == ["word", "key", "count", "rank"]
    assert [r["rank"] for r in R.numbered(df, [], [F.asc("key")]).orderBy("key").collect()] == list(range(1, 3001))
    assert R.numbered(df.limit(0), ["word"], [F.desc("key")]).count() == 0


def test_no_task_holds_a_whole_word(spark):
    df = spark.range(100_000).select(F.lit("hot").alias("word"), F.col("id").cast("string").alias("key"), (F.col("id") % 7).alias("count"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = R.numbered(df, ["word"], [F.desc("count"), F.desc("key")])
        sizes = [r["count"] for r in ranked.groupBy(F.floor((F.col("rank") - 1) / 50_000)).count().collect()]
        plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sizes == [50_000, 50_000]
    window = plan[plan.index("Window") :]
    assert "Aggregate" in window and "key" not in window.split("Aggregate")[0]  # only sums reach the window
