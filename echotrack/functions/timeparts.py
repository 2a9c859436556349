"""UTC days, hours and batch boundaries of timestamps, whatever the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``date_format`` follow
``spark.sql.session.timeZone``. Days, hours and micro-batch boundaries here
are defined in UTC, so they are computed from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """The instant floored to an epoch boundary of ``seconds``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC clock hour holding the instant."""
    return floor_seconds(ts, 3600)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of the instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def utc_hour_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH' of the instant's UTC hour."""
    hour_of_day = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_US)), F.lit(24))
    return F.concat(utc_day(ts).cast("string"), F.lit(" "), F.lpad(hour_of_day.cast("string"), 2, "0"))
