"""Place type tags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from daybook.functions.jsonish import list_literal_items

# Tags that say nothing about a place; removed before showing or matching tags.
GENERIC_TAGS = ("establishment", "point_of_interest", "food")


def clean_tags(types, stop_tags=GENERIC_TAGS) -> Column:
    """Parse a type list literal, sort it (code-point order) and drop every
    generic tag; other repeated tags stay."""
    items = list_literal_items(types)
    stop = F.array(*[F.lit(t) for t in stop_tags])
    kept = F.filter(items, lambda x: ~F.array_contains(stop, x))
    return F.array_sort(kept)
