"""Word segmentation by the Unicode word-boundary rules (UAX #29).

Search engines' standard analyzers split text at Unicode word boundaries,
keep the segments that hold a letter or digit, and lower-case them. Spark has
no such tokenizer, so this one runs as a vectorized pandas UDF: Arrow hands
each task a batch of texts and the ``regex`` module's word-boundary mode
splits them. Everything else in matching stays on Spark.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    import regex
except ImportError:  # the tokenizer needs the regex module at run time only
    regex = None

# Python workers get these functions by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longest token the analyzer emits; longer runs are split into pieces of this size.
MAX_TOKEN_LENGTH = 255


def segment_words(text: str | None) -> list[str] | None:
    """Distinct lower-cased word segments of one text, in first-seen order."""
    if text is None:
        return None
    if regex is None:
        raise RuntimeError("the regex module is needed for word-boundary tokenizing")
    out: dict[str, None] = {}
    for piece in regex.split(r"(?V1w)\b", text):
        if not piece or not regex.search(r"[\p{L}\p{N}]", piece):
            continue
        low = piece.lower()
        for i in range(0, len(low), MAX_TOKEN_LENGTH):
            out.setdefault(low[i:i + MAX_TOKEN_LENGTH], None)
    return list(out)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _segment(texts: pd.Series) -> pd.Series:
    return texts.map(segment_words)


def analyzer_tokens(text: Column | str) -> Column:
    """Distinct lower-cased UAX #29 word tokens of a text column."""
    return _segment(F.col(text) if isinstance(text, str) else text)
