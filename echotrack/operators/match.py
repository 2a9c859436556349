"""Reverse search: match posts against every tracked term at once.

A term matches a post when some search token of the lower-cased term equals
some search token of the lower-cased text (``rain`` matches ``Rain,`` and
``#rain`` but not ``rainy``; ``hail-snow`` matches either word). The match is
an equi-join on the token: posts are exploded into their distinct tokens and
joined with the terms' tokens, a broadcast hash join once the registry's row
count is checked against a bound and a sort-merge join beyond it (see
:mod:`echotrack.operators.joins`). A post that shares several tokens with
one term meets it once per shared token; only the row whose token is the
smallest shared one is kept, so each (post, term) pair appears once without
any post id, shuffle or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.operators.joins import broadcast_if_small

_TOK = "_tok"
_POST_TOKENS = "_post_tokens"
_TERM_TOKENS = "_term_tokens"


def term_tokens(terms: DataFrame, term_col: str = "word", tokenizer=T.distinct_tokens) -> DataFrame:
    """Terms with one row per distinct search token; terms without tokens drop out."""
    with_tokens = terms.withColumn(_TERM_TOKENS, tokenizer(term_col))
    return with_tokens.select("*", F.explode_outer(_TERM_TOKENS).alias(_TOK)).where(F.col(_TOK).isNotNull())


def match_terms(posts: DataFrame, terms: DataFrame, text_col: str = "text", term_col: str = "word",
                tokenizer=T.distinct_tokens) -> DataFrame:
    """One row per (post row, term) that match: all post columns plus the term's.

    Repeated post rows each match. ``terms`` may carry extra columns (for
    instance ``registered_at``), which are kept. ``tokenizer`` maps a text
    column to its distinct lower-cased tokens and is applied to both sides.
    """
    overlap = [c for c in terms.columns if c in posts.columns and c != term_col]
    if overlap:
        raise ValueError(f"posts and terms share columns {overlap}")
    side = broadcast_if_small(term_tokens(terms, term_col, tokenizer))
    # explode_outer: a plain explode makes Catalyst add a non-empty-array filter
    # that evaluates the token regex a second time.
    exploded = posts.withColumn(_POST_TOKENS, tokenizer(text_col)).select(
        "*", F.explode_outer(_POST_TOKENS).alias(_TOK)
    )
    joined = exploded.join(side, _TOK)
    first_shared = F.array_min(F.array_intersect(F.col(_POST_TOKENS), F.col(_TERM_TOKENS)))
    return joined.where(F.col(_TOK) == first_shared).drop(_TOK, _POST_TOKENS, _TERM_TOKENS)


def matches_since(matches: DataFrame, arrival_col: str = "received_at", since_col: str = "registered_at") -> DataFrame:
    """Keep matches of posts that arrived at or after the term was registered,
    as a running stream sees them."""
    return matches.where(F.col(arrival_col) >= F.col(since_col))
