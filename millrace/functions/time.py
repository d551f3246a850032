"""Strict parsing of wall-clock times.

Spark's datetime parser resolves strictly (no 30 February, no hour 24), but
it accepts some shapes the data formats do not allow, so each parser first
checks the exact layout with a regular expression. Times are read in the
session time zone; the jobs in this library expect it to be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with every field zero-padded.
PADDED_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PADDED_FORMAT = "yyyy-MM-dd HH:mm:ss"

# yyyy-M-d H:mm:ss: month, day and hour with one or two digits.
UNPADDED_LAYOUT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
UNPADDED_FORMAT = "yyyy-M-d H:mm:ss"

# US medium date-time as in 'Nov 11, 2015 1:05:36 PM'.
US_LAYOUT = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]$"
US_FORMAT = "MMM d, yyyy h:mm:ss a"


def strict_timestamp(text: Column, layout: str, fmt: str) -> Column:
    """``text`` as a timestamp when it has exactly ``layout`` and is a real time, else null."""
    return F.when(text.rlike(layout), F.try_to_timestamp(text, F.lit(fmt)))


def padded_timestamp(text: Column) -> Column:
    return strict_timestamp(text, PADDED_LAYOUT, PADDED_FORMAT)


def unpadded_timestamp(text: Column) -> Column:
    return strict_timestamp(text, UNPADDED_LAYOUT, UNPADDED_FORMAT)


def us_timestamp(text: Column) -> Column:
    return strict_timestamp(text, US_LAYOUT, US_FORMAT)


def day_start(day: str) -> Column:
    """Midnight at the start of calendar day ``day`` (yyyy-MM-dd)."""
    return F.to_timestamp(F.lit(f"{day} 00:00:00"), PADDED_FORMAT)


def on_day(ts: Column, day: str) -> Column:
    """True when ``ts`` falls on calendar day ``day``: day 00:00 <= ts < next day 00:00."""
    start = day_start(day)
    return (ts >= start) & (ts < F.timestamp_add("DAY", F.lit(1), start))
