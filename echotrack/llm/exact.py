"""Exact deduplication by deterministic block naming.

A text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so that equal blocks and no others share an integer name.
Then adjacent pairs of names are named in the same way, level by level, until
every text has one name. Two texts are equal exactly when their names and
levels are.

Blocks are counted inside each task before the shuffle, so a block that a
third of all documents hold costs no more than any other. To find the name of
its blocks, a document sends a 128-bit digest instead of the block itself. The
names table shows whether two distinct blocks share a digest; should they
ever, naming starts again with another seed, so names stay free of collisions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.llm.storage import saved

BLOCK_BYTES = 8192


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Of documents with equal texts the one with the largest id is kept. A null
    text is an empty text. A null id loses to any other; of rows that repeat
    the kept id and text, one is kept. No documents give no rows.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    texts = documents.select(F.col(id_col).alias("id"), F.sha2(data, 256).alias("sha"), data.alias("data"))
    named = _name_texts(texts, block_bytes)

    rows = named.groupBy("id", "sha", "level", "name").agg(F.sum("copies").alias("copies"))
    groups = rows.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    rows = rows.join(saved(groups, "text-groups"), ["level", "name"])
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _name_texts(texts: DataFrame, block_bytes: int) -> DataFrame:
    """(id, sha, level, name, copies): the identity of every text."""
    size = F.length("data")
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(size / block_bytes), F.lit(1)).cast("int") - 1)
    blocks = texts.select("id", "sha", F.size(starts).alias("blocks"), F.posexplode(F.transform(
        starts, lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "block"))

    distinct = blocks.select("block").distinct()
    for seed in count():
        names = saved(_numbered(distinct, "block").select(*_digest(seed), "name"), "block-names")
        if names.groupBy("d1", "d2").count().where("count > 1").isEmpty():
            break
    level, done = 0, []
    current = blocks.select("id", "sha", "blocks", "pos", F.lit(1).cast("long").alias("copies"), *_digest(seed))
    current = saved(current.join(names, ["d1", "d2"]).drop("d1", "d2"), "named-blocks")
    while True:
        done.append(current.where("blocks = 1").select("id", "sha", F.lit(level).alias("level"), "name", "copies"))
        rest = current.where("blocks > 1")
        if rest.isEmpty():
            break
        current, level = saved(_name_pairs(rest), "named-pairs"), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def _digest(seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + i), F.col("block")).alias(f"d{i + 1}") for i in (0, 1)]


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows sorted within their partitions and numbered; the partition is part of the number."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _name_pairs(current: DataFrame) -> DataFrame:
    """Joins the names at places 2k and 2k + 1 of every text to one; a last single name is paired with -1."""
    def at(place: int) -> Column:
        return F.max(F.when(F.col("pos") % 2 == place, F.col("name")))

    pairs = current.groupBy("id", "sha", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("half")).agg(
        at(0).alias("left"), F.coalesce(at(1), F.lit(-1)).alias("right"),
        F.sum(F.when(F.col("pos") % 2 == 0, F.col("copies"))).alias("copies"),
    )
    pairs = saved(pairs, "name-pairs")
    names = saved(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
    return pairs.join(names, ["left", "right"]).select(
        "id", "sha", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), F.col("half").alias("pos"), "copies", "name"
    )


def keep_one(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, columns unchanged.

    Of rows that repeat both id and text, or have no id, one stays like of any others.
    """
    found = exact_duplicates(documents, id_col, text_col).where(~F.col("kept"))
    stays = F.col(id_col).eqNullSafe(F.col("keep_id"))
    copies = saved(found.select(F.col(id_col).alias("copy_id"), F.col("text_sha256").alias("copy_sha"), stays.alias("stays")).distinct(), "copies")
    sha = F.sha2(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"), 256)
    # Whole rows travel in one column, so that no column of theirs can clash with the others.
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), sha.alias("sha"))
    same = F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("sha") == F.col("copy_sha"))
    # Rows that repeat the kept id and text are few or none. In a table of their own, the planner sees that and need not
    # shuffle all texts to find them.
    repeated = rows.join(saved(copies.where("stays"), "repeated-ids"), same).dropDuplicates(["copy_id", "copy_sha"])
    return rows.join(copies, same, "left_anti").select("row").union(repeated.select("row")).select("row.*")
