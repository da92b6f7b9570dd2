"""Time expressions.

Dates are always taken in UTC from the instant itself (``unix_micros``), so the
result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from daybook.functions.numbers import strip_ws

MICROS_PER_DAY = 86_400_000_000

# Seconds between 1970-01-01 and 2001-01-01 UTC: device stores count from 2001.
DEVICE_EPOCH_OFFSET = 978_307_200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_to_timestamp(text, offset: int = DEVICE_EPOCH_OFFSET) -> Column:
    """Seconds (as text, fractions allowed) after an epoch to a timestamp.

    ``offset`` is the epoch in seconds after 1970-01-01 UTC; the default is the
    2001 epoch of device stores, 0 reads Unix seconds. Null, empty, blank and
    non-finite text (``NaN``, ``inf``) give null, as do instants beyond what a
    timestamp holds. Fractions are kept to the microsecond (rounded half up).
    """
    secs = strip_ws(_col(text)).try_cast("decimal(28,9)")
    micros = F.round((secs + F.lit(offset)) * F.lit(1_000_000), 0).try_cast("long")
    return F.timestamp_micros(micros)


def seconds_to_timestamp(seconds) -> Column:
    """Whole Unix seconds to a timestamp; null beyond what a timestamp holds."""
    return F.timestamp_micros(F.try_multiply(_col(seconds).cast("long"), F.lit(1_000_000).cast("long")))


def parse_mdy_date(text) -> Column:
    """Month/day/year text with one- or two-digit month and day to a date.

    ``1/5/2024`` and ``01/05/2024`` give the same day; anything else gives null.
    """
    t = strip_ws(_col(text))
    ok = t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    return F.when(ok, F.try_to_date(t, "M/d/yyyy"))


def week_ending_monday(d) -> Column:
    """The first Monday on or after a date (weeks labelled by their closing Monday)."""
    return F.next_day(F.date_sub(_col(d), 1), "Mon")


def month_end(d) -> Column:
    return F.last_day(_col(d))


def utc_instant(value) -> dt.datetime:
    """An ISO text (``2025-01-01`` or ``2025-01-01 00:00:00``) or datetime as a UTC instant."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC instant given as text or datetime."""
    return F.lit(utc_instant(value)).cast("timestamp")
