"""JSON text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(c) -> Column:
    """Whether a text is exactly one JSON value; repeated keys are fine.

    The text must be the only item of an array and leave the object around it
    intact, so neither a second value nor a stray bracket passes.
    """
    t = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    whole = F.get_json_object(F.concat(F.lit('{"value":'), t, F.lit(',"end":true}')), "$.end") == "true"
    return F.coalesce(alone & whole, F.lit(False))


def json_value(c) -> Column:
    """Parse JSON text into a VARIANT; null when it is not one JSON value.

    Truncated documents, text after the value and non-JSON text all give null. Of
    repeated keys the last counts, which Spark allows by a setting of the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.when(is_json(c), F.try_parse_json(_col(c)))


def list_literal_items(c) -> Column:
    """Items of a single-quoted list literal such as ``['cafe', 'food']``."""
    return F.regexp_extract_all(_col(c), F.lit(r"'([^']*)'"), 1)
