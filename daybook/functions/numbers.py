"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. NaN, inf and anything else are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim all white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number(c, to: str = "double") -> Column:
    """Text to a number of type ``to``; null unless it is a finite decimal."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(t.try_cast("double")) < float("inf")), t.try_cast(to))


def number_text_problem(c) -> Column:
    """Why a text value is not a usable number: 'null', 'empty', 'not_numeric' or null."""
    t = strip_ws(c)
    return (F.when(_col(c).isNull(), F.lit("null"))
            .when(t == "", F.lit("empty"))
            .when(~t.rlike(DECIMAL_TEXT) | t.try_cast("double").isNull()
                  | F.isnan(t.try_cast("double"))
                  | (F.abs(t.try_cast("double")) == float("inf")), F.lit("not_numeric")))
