"""Substring search for many strings at once.

Testing every text against every string would take their product. Instead,
every string is filed under one of its runs of ``RUN`` characters, the one that
fewest strings share. Only texts with that run are tested, and a join on runs
finds them. A string shorter than a run is filed under itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echotrack.operators.joins import broadcast_if_small

RUN = 4


def runs_of(text: Column, length: int) -> Column:
    """The distinct runs of ``length`` characters, overlapping ones included."""
    # A look-ahead matches at every character without consuming it.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1))


def filed_terms(terms: DataFrame, term_col: str = "word") -> DataFrame:
    """``terms`` with the run that each is filed under, as ``_run``."""
    word = F.col(term_col)
    runs = F.when(F.length(word) < RUN, F.array(word)).otherwise(runs_of(word, RUN))
    listed = terms.select(word, F.explode(runs).alias("_run")).distinct()
    shared = listed.join(listed.groupBy("_run").count(), "_run")
    return terms.join(shared.groupBy(term_col).agg(F.min_by("_run", F.struct("count", "_run")).alias("_run")), term_col)


def containing(posts: DataFrame, terms: DataFrame, text_col: str = "text", term_col: str = "word") -> DataFrame:
    """One row per (post row, term) where the text contains the term, compared character by character.

    An empty term is in every text. Null texts and null terms match nothing.
    """
    filed = filed_terms(terms, term_col)
    lengths = [r[0] for r in filed.select(F.length("_run")).distinct().collect()]  # from 0 to RUN
    text = F.col(text_col)
    runs = F.concat(*(runs_of(text, n) if n else F.array(F.lit("")) for n in lengths or [0]))
    # explode_outer, as a plain explode adds a filter that looks for the runs twice
    listed = posts.select("*", F.explode_outer(runs).alias("_run"))
    return listed.join(broadcast_if_small(filed), "_run").where(F.contains(text, F.col(term_col))).drop("_run")
