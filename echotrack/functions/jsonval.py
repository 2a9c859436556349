"""Typed reads of JSON values held as VARIANT columns.

Messages are parsed once with ``from_json`` into VARIANT fields, so a field
that is absent, null or of an unexpected JSON type can be told apart from a
real value without parsing the message again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps hold microseconds in 64 bits.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
_NUMERIC_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def field(v: Column, path: str) -> Column:
    """A nested VARIANT value, or null when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, null for any other type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_number(v: Column) -> Column:
    """The value as a double when it is a JSON number, null otherwise."""
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), F.try_variant_get(v, "$", "double"))


def json_present(v: Column) -> Column:
    """True when the key exists and holds a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def json_digits_long(v: Column) -> Column:
    """A string of digits or a JSON integer, as a long; null otherwise."""
    s = F.try_variant_get(v, "$", "string")
    return F.when(s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))


def epoch_millis_ts(v: Column) -> Column:
    """Epoch milliseconds (digits or an integer) as a UTC timestamp; null beyond what a timestamp holds."""
    millis = json_digits_long(v)
    return F.timestamp_millis(F.when(millis <= MAX_EPOCH_MILLIS, millis))
