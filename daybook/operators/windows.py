"""Trailing periods, capped values, row-frame windows and top-n per group.

Windows always partition by the entity columns, so each task holds one
entity's days rather than the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def period_start(as_of, period: str) -> Column:
    """Start (exclusive) of a trailing period ending at ``as_of``.

    ``period`` is ``'<n> days'``, ``'<n> months'`` or ``'<n> years'``; months and
    years step by calendar month as SQL intervals do.
    """
    n, unit = period.split()
    n = int(n)
    unit = unit.rstrip("s")
    d = as_date(as_of)
    if unit == "day":
        return F.date_sub(d, n)
    if unit == "month":
        return F.add_months(d, -n)
    if unit == "year":
        return F.add_months(d, -12 * n)
    raise ValueError(f"unknown period unit: {period}")


def trailing_period(df: DataFrame, date_col: str, period: str, as_of) -> DataFrame:
    """Rows strictly after ``as_of`` minus ``period``; no upper bound."""
    return df.filter(F.col(date_col) > period_start(as_of, period))


def trailing_mean(df: DataFrame, value: str, period: str, as_of, by: Sequence[str] = (),
                  date_col: str = "date", out: str | None = None) -> DataFrame:
    """Mean of ``value`` over rows strictly after ``as_of`` minus ``period``,
    per entity; an entity whose rows all fall earlier gets null."""
    recent = F.col(date_col) > period_start(as_of, period)
    return df.groupBy(*by).agg(F.avg(F.when(recent, F.col(value).cast("double"))).alias(out or f"avg_{value}"))


def capped_activity(df: DataFrame, value: str, floor, cap) -> DataFrame:
    """Rows whose value is above ``floor``, with the value capped at ``cap``."""
    return df.filter(F.col(value) > F.lit(floor)).withColumn(value, F.least(F.col(value), F.lit(cap)))


def rolling_row_mean(df: DataFrame, by: Sequence[str], order: str, value: str,
                     out: str, rows: int = 7) -> DataFrame:
    """Mean of this row and up to ``rows - 1`` preceding rows of the entity.

    Frames count rows, not days: gaps are not filled and the first rows
    average fewer values.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def latest_rows(df: DataFrame, ts: str, n: int, until, by: Sequence[str] = (),
                 tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The ``n`` newest rows per entity at or before ``until`` (a UTC instant
    or ISO text); ``tie_breakers`` order rows with equal times."""
    from daybook.functions import utc_timestamp
    recent = df.filter(F.col(ts) <= utc_timestamp(until))
    return newest_per_group(recent, list(by), [F.col(ts).desc(), *tie_breakers], n)


def newest_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                     rank_col: str | None = None) -> DataFrame:
    """The ``n`` first rows of each group in ``order``.

    ``row_number`` filtered by a literal bound is planned as a partial
    WindowGroupLimit before the shuffle, so a hot group sends at most ``n``
    rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)
