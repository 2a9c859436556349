"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own size. What a capped source leaves is
shared among the others by weight, again and again until no source is above
its cap. The level is found from sums over the table of sources; only those
sums reach the driver.

A source's target is filled with whole repetitions of all its documents and
one fractional repetition: documents in a seeded random order, taken until the
target is reached. Instead of sorting the documents, which would put a large
source into one task, sizes are summed by ranges of the random number, and
only the range in which the target is reached is looked at row by row. The
result is one cut-off number per source, which joins the documents without
shuffling their texts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echotrack.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
# The random order is cut into 2 ** RANGE_BITS ranges per source.
RANGE_BITS = 12


def source_sizes(documents: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(source, source_size): words per source; a null source is a source of its own."""
    return documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(word_count(text_col)).alias("source_size"))


def word_count(text_col: str):
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight).

    The targets add up to ``total`` unless the caps of all sources add up to
    less; then every source is at its cap. A source with a null, zero or
    negative weight gets nothing.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (cap <= weight * F.lit(level))
        row = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("open_weight"),
            F.sum(full.cast("int")).alias("capped"),
        ).first()
        if row["capped"] is None or row["capped"] == capped:
            break
        capped = row["capped"]
        if not row["open_weight"]:
            level = math.inf
            break
        level = max(0.0, total - row["used"]) / row["open_weight"]
    share = F.when(weight > 0, cap if math.isinf(level) else F.least(cap, weight * F.lit(level))).otherwise(0.0)
    return sources.withColumn("target", share)


def mix(documents: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = 3.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", whole_texts: bool = False) -> DataFrame:
    """How much of every document the mix takes.

    ``weights`` has one row (source, weight) per source; a source without one
    gets nothing. ``total`` is the size of the mix in words, by default that
    of all documents. Returns the documents with ``size`` (words),
    ``source_size``, ``target`` (both of the source), ``repeats`` (whole
    copies) and ``taken`` (words taken, repeats counted); columns of the input
    with these names are replaced. Null texts have size 0 and are never taken.
    The draw depends on id, text and seed alone, so reruns agree; rows that
    repeat both id and text are drawn together. Where the target ends within a
    document, only a part of its words is counted as taken. With
    ``whole_texts`` it is taken whole or left out instead, whichever comes
    nearer to the target.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = saved(documents.select(F.col(source_col).alias("source"), draw.alias("draw"), word_count(text_col).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if total is None:
        total = float(sized.agg(F.sum("size")).first()[0] or 0)
    weights = weights.select(F.col("source").alias("weight_of"), "weight")
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("weight_of")), "left").drop("weight_of")
    targets = fill_targets(saved(sources, "mix-sources"), total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = _cut_offs(sized, targets)
    if whole_texts:
        cuts = cuts.withColumn("part", (F.col("part") >= 0.5).cast("double"))
    plan = saved(cuts, "mix-plan")

    plan = plan.select(*(F.col(c).alias(f"_mix_{c}") for c in plan.columns))
    joined = documents.withColumn("size", word_count(text_col)).join(plan, F.col(source_col).eqNullSafe(F.col("_mix_source")), "left")
    extra = (
        F.when(draw < F.col("_mix_cut"), F.col("size"))
        .when(draw == F.col("_mix_cut"), F.floor(F.col("size") * F.col("_mix_part")))
        .otherwise(0)
    )
    out = (
        joined.withColumn("source_size", F.col("_mix_source_size"))
        .withColumn("target", F.col("_mix_target"))
        .withColumn("repeats", F.when(F.col("size") > 0, F.col("_mix_whole")).otherwise(0))
        .withColumn("taken", (F.col("_mix_whole") * F.col("size") + extra).cast("long"))
    )
    return out.drop(*plan.columns)


def _cut_offs(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds (cut, part) per source: rows drawn below ``cut`` give one more copy, those at it the part."""
    wanted = targets.select(F.col("source").alias("of"), "rest")
    same = F.col("source").eqNullSafe(F.col("of"))

    def reached(rows: DataFrame, key: str) -> DataFrame:
        """The key at which each source's running size reaches what is left to take."""
        upto = F.sum("size").over(Window.partitionBy("source").orderBy(key))
        run = rows.withColumn("before", upto - F.col("size")).join(wanted, same)
        return run.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))

    in_range = F.shiftright("draw", 64 - RANGE_BITS)
    ranges = sized.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("size"))
    last = reached(ranges, "range").select(F.col("source").alias("of"), "range", F.col("rest") - F.col("before"))
    last = last.toDF("of", "range", "rest")
    close = sized.join(last, same & (in_range == F.col("range"))).groupBy("source", "draw").agg(F.sum("size").alias("size"))
    wanted = last.select("of", "rest")
    cut = reached(close, "draw").select(
        F.col("source").alias("of"), F.col("draw").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("part")
    )
    return targets.join(cut, same, "left").drop("of")


def repeated_rows(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: every taken document once per repetition, numbered from 0 in ``repetition``.

    A last, partial repetition holds the first words of the text, joined by single spaces.
    """
    rest = (F.col("taken") - F.col("repeats") * F.col("size")).cast("int")
    copies = F.col("repeats") + (rest > 0).cast("int")
    rows = mixed.where(copies > 0).withColumn("repetition", F.explode(F.sequence(F.lit(0), copies - 1)))
    head = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(WORD), 0), 1, rest), " ")
    partial = (F.col("repetition") == F.col("repeats")) & (rest < F.col("size"))
    return rows.withColumn(text_col, F.when(partial, head).otherwise(F.col(text_col)))
