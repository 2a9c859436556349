"""Chat formatting of reply trees.

Messages that answer each other form trees. Every path from a root to a leaf
is a possible conversation. The paths are found by joining the table of reply
links with itself: each round doubles the distance that a link spans, so the
number of rounds grows with the logarithm of the depth. Paths are ranked by
the mean score of their messages, and each chosen one is formatted as one
conversation with a mask over the assistant's texts.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn. Control
strings inside roles and texts are broken up with a backslash, and backslashes
are doubled, so the formatted text reads back to exactly what went in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echotrack.llm.storage import saved

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and other common chat templates.
CONTROL = (START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    starts = "|".join(re.escape(c) for c in CONTROL)
    return F.regexp_replace(doubled, f"(?s)(?={starts})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def thread_of_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Turns of plain conversations as reply trees of one branch: each turn answers the one before.

    Rows with the same turn number keep a fixed order, by role and text; a null turn number comes first.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    place = F.row_number().over(order)
    numbered = turns.select(F.col(conv_col).alias("conv_id"), place.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(1.0).alias("score"))


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Formats the best ``branches`` root-to-leaf paths of every conversation, or all of them.

    ``messages`` has conv_id, message_id, parent_id, role, text and score;
    other columns are ignored. Returns conv_id, leaf_id, branch (from 1, by
    mean score, then leaf id), score, formatted, and loss_spans, the places of
    the assistant's texts in ``formatted`` as (start, length) in characters,
    counted from 0.

    A message whose parent is null or unknown is a root. Null roles and texts
    count as empty, null scores as 0. Of rows that repeat a message id, the
    first by role and text is used; a message without an id is a leaf of its
    own. Messages in or below a loop of replies have no root and no path.
    """
    rows = messages.select("conv_id", "message_id", "parent_id",
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                           F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    # Rows without an id are told apart by all they hold.
    apart = F.when(F.col("message_id").isNull(), F.xxhash64("parent_id", "role", "text", "score"))
    first = F.min(F.struct("role", "text", "score", "parent_id")).alias("m")
    nodes = rows.groupBy("conv_id", "message_id", apart.alias("apart")).agg(first).select("conv_id", "message_id", "apart", "m.*")
    nodes = saved(nodes, "messages")

    key = ["conv_id", "message_id", "apart"]
    known = nodes.where("message_id is not null").select(F.col("conv_id").alias("c"), F.col("message_id").alias("up"))
    replies = nodes.join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("parent_id") == F.col("up"))).select(*key, "up")
    replies = saved(replies, "replies")
    answered = replies.select(F.col("conv_id").alias("c"), "up").distinct()
    leaves = nodes.join(answered, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("up")), "left_anti")
    steps = _paths(leaves.select(*key), replies, nodes.count())

    on = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("message_id").eqNullSafe(F.col("m")) & F.col("apart").eqNullSafe(F.col("a"))
    turns = steps.join(nodes.toDF("c", "m", "a", "role", "text", "score", "parent_id"), on)
    path = ["conv_id", "leaf_id", "leaf_apart"]
    if branches is not None:
        scores = turns.groupBy(*path).agg(F.avg("score").alias("mean"))
        best = Window.partitionBy("conv_id").orderBy(F.desc("mean"), "leaf_id", "leaf_apart")
        chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        chosen = chosen.select(F.col("conv_id").alias("c2"), F.col("leaf_id").alias("l2"), F.col("leaf_apart").alias("a2"))
        same = F.col("conv_id").eqNullSafe(F.col("c2")) & F.col("leaf_id").eqNullSafe(F.col("l2")) & F.col("leaf_apart").eqNullSafe(F.col("a2"))
        turns = turns.join(chosen, same, "left_semi")
    return _format(turns, path)


def _paths(leaves: DataFrame, replies: DataFrame, messages: int) -> DataFrame:
    """(conv_id, leaf_id, leaf_apart, message_id, apart, up): every message on the path above each leaf."""
    steps = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), F.col("apart").alias("leaf_apart"),
                          "message_id", "apart", F.lit(0).alias("up"))
    jumps = replies.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("apart").alias("a"), F.col("up").alias("to"))
    span = 1
    while not jumps.isEmpty():
        at = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("message_id").eqNullSafe(F.col("m")) & F.col("apart").eqNullSafe(F.col("a"))
        if span > messages:  # only loops reach further up than there are messages
            lost = jumps.select("c", "m", "a")
            leaf = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("leaf_id").eqNullSafe(F.col("m")) & F.col("leaf_apart").eqNullSafe(F.col("a"))
            return steps.join(lost, leaf, "left_anti")
        further = steps.join(jumps, at).select("conv_id", "leaf_id", "leaf_apart", F.col("to").alias("message_id"),
                                               F.lit(None).cast("long").alias("apart"), (F.col("up") + span).alias("up"))
        steps = saved(steps.union(further), "paths")
        onward = jumps.where("a is null").select(F.col("c").alias("c2"), F.col("m").alias("m2"), F.col("to").alias("to2"))
        same = F.col("c").eqNullSafe(F.col("c2")) & (F.col("to") == F.col("m2"))
        jumps = saved(jumps.join(onward, same).select("c", "m", "a", F.col("to2").alias("to")), "jumps")
        span *= 2
    return steps


def _format(turns: DataFrame, path: list[str]) -> DataFrame:
    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(START), role, F.lit(SEP))
    pieces = turns.select(*path, "up", "score", F.col("role") == "assistant", head, text).toDF(*path, "up", "score", "loss", "head", "body")
    chars = F.length("head") + F.length("body") + len(END)
    before = F.sum(chars).over(Window.partitionBy(*path).orderBy(F.desc("up"))) - chars
    span = F.struct((before + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))
    pieces = pieces.withColumn("span", span).withColumn("piece", F.concat("head", "body", F.lit(END)))
    turn = F.struct((-F.col("up")).alias("place"), "piece", "loss", "span")
    paths = pieces.groupBy(*path).agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["span"])
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id", "leaf_apart"))
    return paths.select("conv_id", "leaf_id", rank.alias("branch"), "score",
                        F.array_join(F.col("turns.piece"), "").alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, re.escape(END), -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, re.escape(SEP), 2)
        role = F.substring(parts[0], len(START) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and reports, per conversation, what reads back from the result."""
    made = format_reply_trees(thread_of_turns(turns))
    back, loss = read_back(F.col("formatted")), masked_text(F.col("formatted"), F.col("loss_spans"))
    made = made.select("conv_id", "formatted", back.alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
