"""Time expressions.

The tables hold zone-less timestamps carrying UTC wall-clock time. Epoch
seconds are computed from the wall-clock fields directly, so the result does
not depend on the session time zone (no daylight-saving gaps or overlaps).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zone-less UTC wall-clock timestamp, as bigint."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.floor(F.second(ts)).cast("long")
    )


def utc_seconds(value: str | dt.datetime | int) -> int:
    """Epoch seconds of a bound given as 'YYYY-MM-DD HH:MM:SS' (UTC), a datetime or seconds."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("/", "-"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def wall_clock(seconds: int) -> dt.datetime:
    """The zone-less UTC wall-clock datetime of epoch seconds."""
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def ntz_literal(seconds: int) -> Column:
    """A zone-less timestamp literal for epoch seconds, independent of the session and process zones."""
    return F.lit(wall_clock(seconds).isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """A zone-less timestamp cut down to its hour, computed from its fields (no zone conversion)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_instant(day: Column, hhmm: Column) -> Column:
    """A zone-less timestamp from a date and an 'HH:00' string; null when the string is malformed."""
    hour = F.when(hhmm.rlike("^([01][0-9]|2[0-3]):00$"), F.substring(hhmm, 1, 2).cast("int"))
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))
