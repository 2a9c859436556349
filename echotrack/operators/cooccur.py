"""Co-occurrence pairs and their counts.

Matched (post, term) rows are exploded into (term, neighbour) pairs and
counted. Counting is a grouped ``count`` whose partial aggregation runs before
the shuffle, so a very frequent term is summed inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echotrack.functions import text as T


def neighbour_pairs(matches: DataFrame, stop: DataFrame | None, text_col: str = "text",
                    extra_cols: tuple[str, ...] = (), include_self: bool = True) -> DataFrame:
    """(word, neighbour) per matched post: its distinct lower-cased words minus stop words.

    The term's own words are kept as neighbours unless ``include_self`` is
    off, which drops the neighbour equal to the lower-cased term. ``stop`` has
    one column ``word``; it is removed with an anti join.
    """
    pairs = matches.select(*extra_cols, "word", F.explode_outer(T.distinct_lower_words(text_col)).alias("neighbour"))
    pairs = pairs.where(F.col("neighbour").isNotNull())
    if not include_self:
        pairs = pairs.where(F.col("neighbour") != F.lower("word"))
    if stop is not None:
        stop_side = stop.select(F.col("word").alias("neighbour"))
        pairs = pairs.join(stop_side, "neighbour", "left_anti")
    return pairs


def hashtag_pairs(matches: DataFrame, text_col: str = "text", lower: bool = True, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """(word, tag) per hashtag occurrence in the matched post, repeats counted.

    A text with a bare '#' gives no tags.
    """
    t = F.lower(F.col(text_col)) if lower else F.col(text_col)
    pairs = matches.select(*extra_cols, "word", F.explode_outer(T.strict_hashtags(t)).alias("tag"))
    return pairs.where(F.col("tag").isNotNull())


def stored_hashtag_pairs(matches: DataFrame, tags_col: str = "hashtags") -> DataFrame:
    """(word, tag) per element of the post's stored hashtag list, case kept."""
    return matches.select("word", F.explode(F.col(tags_col)).alias("tag"))


def count_pairs(pairs: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination."""
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
