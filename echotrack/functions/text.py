"""Text functions on columns: tokens, words, hashtags, ASCII folding, trimming.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns the counting rules are defined by (Java regex syntax, also valid RE2).
# Whitespace is the six ASCII characters space, tab, LF, VT, FF and CR.
WHITESPACE = " \\t\\n\\x0B\\f\\r"
# Search tokens: runs of letters, digits and _ joined by single ' or . characters.
TOKEN = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"
# Whitespace-separated words.
WORD = f"[^{WHITESPACE}]+"
# A hashtag: '#', optional whitespace, then a run of non-whitespace, non-'#' characters.
HASHTAG = f"#[{WHITESPACE}]*([^{WHITESPACE}#]+)"
# A bare '#': followed only by whitespace up to the next '#' or the end of the text.
BARE_HASH = f"#[{WHITESPACE}]*(?:#|\\z)"
# Any character above U+007F.
NON_ASCII = "[^\\x00-\\x7F]"
# Characters trimmed from the ends of stop-word lines.
LINE_TRIM = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Search tokens of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Distinct search tokens of the lower-cased text."""
    return F.array_distinct(tokens(text))


def words(text: Column | str) -> Column:
    """Whitespace-separated words, with no empty pieces."""
    return F.regexp_extract_all(_col(text), F.lit(WORD), 0)


def distinct_lower_words(text: Column | str) -> Column:
    """Distinct whitespace-separated words of the lower-cased text."""
    return F.array_distinct(words(F.lower(_col(text))))


def hashtags(text: Column | str) -> Column:
    """Hashtags cut from the text, case kept, repeats kept, in order."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG), 1)


def has_bare_hash(text: Column | str) -> Column:
    """True when some '#' has no word after it."""
    return _col(text).rlike(BARE_HASH)


def strict_hashtags(text: Column | str) -> Column:
    """Hashtags of a text, or none at all when it holds a bare '#'."""
    t = _col(text)
    return F.when(has_bare_hash(t), F.array().cast("array<string>")).otherwise(hashtags(t))


def ascii_only(text: Column | str) -> Column:
    """Delete every character above U+007F ('São' becomes 'So')."""
    return F.regexp_replace(_col(text), NON_ASCII, "")


def place_label(name: Column | str, country_code: Column | str) -> Column:
    """'name, CC'; null when either part is null."""
    return F.concat(_col(name), F.lit(", "), _col(country_code))


def trim_line(line: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends of a line."""
    return F.btrim(_col(line), F.lit(LINE_TRIM))


def contains_any(text: Column | str, needles: list[str]) -> Column:
    """Case-sensitive substring test against a list of strings."""
    t = _col(text)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.contains(t, F.lit(needle))
    return cond
