"""Coordinates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dms_to_degrees(deg, minutes, seconds, ref) -> Column:
    """Degrees, minutes and seconds to signed decimal degrees; ``S`` and ``W``
    (any case, edge spaces ignored) are negative."""
    value = _col(deg) + _col(minutes) / F.lit(60.0) + _col(seconds) / F.lit(3600.0)
    hemi = F.upper(F.trim(_col(ref)))
    return F.when(hemi.isin("S", "W"), -value).otherwise(value)
