"""Finding benchmark items inside documents.

An item is looked for in windows of its own size. A window that is similar
enough must hold one of the item's first few shingles, so only windows placed
by such a shared shingle are fingerprinted; no other window could pass the
final check. Fingerprints are 64-bit SimHashes of the window's words. They are
cut into one block more than the radius has bits: of two fingerprints within
the radius, at least one block is equal, so joining on blocks finds all such
pairs. Each pair is then verified by the exact similarity of its shingles,
weighted by how often they occur.

An item with fewer words than a shingle must occur word for word. For these,
all runs of exactly their lengths are looked up.

All of it is expressed in built-in functions. The table of item shingles is
saved first, so that the planner broadcasts it only if its real size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.llm.storage import saved

NOT_WORD = r"[^\p{L}\p{N}]+"
BITS = 64


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def shingle_hashes(words: Column, n: int | Column) -> Column:
    """Hashes of all runs of n words, or of the whole sequence where it is shorter."""
    last = F.greatest(F.size(words) - n + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, n)))


def simhash(words: Column) -> Column:
    """A fingerprint in which each bit is the majority of that bit in the hashes of all words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def add_bit(found: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return found.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), add_bit)


def blocks_of(fingerprint: Column, radius: int) -> Column:
    """(block number, bits) of radius + 1 blocks that cover the fingerprint."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    masked = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.struct(F.lit(i).alias("block"), bits.alias("bits")) for i, bits in enumerate(masked)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays in which repeated elements count as often as they occur."""
    def told_apart(x: Column) -> Column:
        def times_before(h: Column, i: Column) -> Column:
            return F.struct(h.alias("h"), F.size(F.filter(F.slice(x, 1, i), lambda y: y == h)).alias("n"))

        plain = F.transform(x, lambda h: F.struct(h.alias("h"), F.lit(0).alias("n")))
        return F.when(F.size(F.array_distinct(x)) == F.size(x), plain).otherwise(F.transform(x, times_before))

    both = F.size(F.array_intersect(told_apart(a), told_apart(b)))
    return both / (F.size(a) + F.size(b) - both)


def contaminated(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8, radius: int = 15,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, start_word, n_words, similarity): the best window of every item found in a document.

    ``benchmark`` has item_id and text. Null texts and texts without words
    match nothing; an item shorter than a shingle must occur exactly. Rows that
    repeat an id are one document with several texts. A document without any
    item has no row.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.select("item_id", F.size("words").alias("n"), shingle_hashes(F.col("words"), shingle).alias("item"), simhash(F.col("words")).alias("print"))
    every_item = saved(items, "benchmark-items")
    items = every_item.where(F.col("n") >= shingle)
    # A similar window lacks at most this share of an item's shingles; 0.2 * 10 must not round to less than 2.
    needed = F.floor((1 - threshold) * F.size("item") + 1e-6).cast("int") + 1
    seeds = items.select("n", F.posexplode(F.slice("item", 1, needed)).alias("skip", "hash")).distinct()

    texts = documents.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    places = texts.where(F.size("words") > 0).select("id", F.posexplode(shingle_hashes(F.col("words"), shingle)).alias("pos", "hash"))
    start = F.greatest(F.col("pos") - F.col("skip"), F.lit(0))
    hits = saved(places.join(saved(seeds, "item-shingles"), "hash").select("id", start.alias("start"), "n").distinct(), "item-places")

    placed = hits.groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("windows")).withColumnRenamed("id", "of")
    windows = texts.join(placed, F.col("id").eqNullSafe(F.col("of"))).select("id", "words", F.explode("windows").alias("w"))
    windows = windows.select("id", "w.start", "w.n", F.slice("words", F.col("w.start") + 1, F.col("w.n")).alias("words")).where(F.size("words") > 0)
    windows = saved(windows.select("id", "start", "n", shingle_hashes(F.col("words"), shingle).alias("window"), simhash(F.col("words")).alias("seen")), "windows")

    def by_block(rows: DataFrame, fingerprint: str) -> DataFrame:
        return rows.withColumn("b", F.explode(blocks_of(F.col(fingerprint), radius))).select("*", "b.block", "b.bits").drop("b")

    pairs = by_block(windows.select("id", "start", "n", "seen"), "seen").join(by_block(items.select("item_id", "n", "print"), "print"), ["n", "block", "bits"])
    near = F.bit_count(F.col("seen").bitwiseXOR(F.col("print"))) <= radius
    pairs = saved(pairs.where(near).select("id", "start", "n", "seen", "item_id").distinct(), "near-windows")

    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("start") == F.col("s")) & (F.col("n") == F.col("m")) & (F.col("seen") == F.col("p"))
    checked = pairs.join(windows.toDF("i", "s", "m", "window", "p"), same).join(items.select("item_id", "item"), "item_id")
    checked = checked.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("best")
    found = checked.groupBy("id", "item_id").agg(best)
    found = found.select(F.col("id").alias(id_col), "item_id", (-F.col("best.back")).alias("start_word"), F.col("best.n").alias("n_words"), "best.similarity")
    short = every_item.where(F.col("n") < shingle).select("item_id", "n", F.col("item")[0].alias("hash"))
    lengths = [r["n"] for r in short.select("n").distinct().collect()]  # fewer than a shingle has words
    return found.union(_exact_places(texts, short, lengths).toDF(*found.columns)) if lengths else found


def _exact_places(texts: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """(id, item_id, start, n, similarity): the first place of every short item in a document."""
    sized = texts.select("id", "words", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where(F.size("words") >= F.col("n"))
    runs = sized.select("id", "n", F.posexplode(shingle_hashes(F.col("words"), F.col("n"))).alias("start", "hash"))
    first = runs.join(saved(short, "short-items"), ["n", "hash"]).groupBy("id", "item_id", "n").agg(F.min("start").alias("start"))
    return first.select("id", "item_id", "start", "n", F.lit(1.0))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item, columns unchanged.

    Rows are told apart by their texts, so ids may be missing or repeated.
    """
    digest = F.unhex(F.sha2(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"), 256))
    rows = documents.select(F.struct("*").alias("row"), digest.alias("digest"), F.col(text_col).alias("text"))
    found = contaminated(rows.select("digest", "text"), benchmark, id_col="digest", **options).select(F.col("digest").alias("found")).distinct()
    return rows.join(saved(found, "contaminated"), F.col("digest") == F.col("found"), "left_anti").select("row.*")
