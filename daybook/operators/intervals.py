"""Time intervals: covered time, overlaps and what stays uncovered.

Intervals are ``start`` (included) and ``end`` (excluded), in whole microseconds since
1970. They are first cut at the bounds of fixed time buckets. Everything after that
happens inside one entity's bucket, so the busiest user is spread over many
tasks and only intervals of the same hours are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def micros_after(start: Column, seconds: Column) -> Column:
    """``start`` plus a duration rounded to the microsecond; negative and non-finite durations are 0."""
    finite = seconds.isNotNull() & ~F.isnan(seconds) & (seconds > 0) & (seconds < F.lit(float("inf")))
    return start + F.when(finite, F.round(seconds * F.lit(1_000_000.0)).cast("long")).otherwise(F.lit(0))


def cut_at_buckets(intervals: DataFrame, width: int = HOUR) -> DataFrame:
    """Intervals of positive length as one piece for each ``bucket`` of ``width`` microseconds that they touch."""
    first, last = (F.floor(x / F.lit(width)) for x in (F.col("start"), F.col("end") - 1))
    pieces = intervals.where(F.col("end") > F.col("start")).withColumn("bucket", F.explode(F.sequence(first, last)))
    return pieces.withColumns({"start": F.greatest("start", F.col("bucket") * width),
                               "end": F.least("end", (F.col("bucket") + 1) * width)})


def covered_time(intervals: DataFrame, by: Sequence[str], width: int = HOUR) -> DataFrame:
    """Time covered by at least one interval of an entity: ``by, bucket, start, end``, without overlaps.

    A stretch that crosses the bound of a bucket stays cut there.
    """
    order = Window.partitionBy(*by, "bucket").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut_at_buckets(intervals.select(*by, "start", "end"), width).distinct()
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    numbered = pieces.withColumn("_opens", opens.cast("int")).withColumn("_stretch", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*by, "bucket", "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("_stretch"))


def overlaps(intervals: DataFrame, covered: DataFrame, by: Sequence[str], width: int = HOUR) -> DataFrame:
    """``intervals`` once for each stretch of ``covered`` that they meet, with the shared time as ``overlap``.

    ``covered`` is a result of :func:`covered_time` with the same entity and width.
    """
    pieces = cut_at_buckets(intervals, width)
    other = covered.select(*by, "bucket", F.col("start").alias("_start"), F.col("end").alias("_end"))
    shared = F.least("end", "_end") - F.greatest("start", "_start")
    return (pieces.join(other, [*by, "bucket"]).where((F.col("start") < F.col("_end")) & (F.col("end") > F.col("_start")))
            .withColumn("overlap", shared).drop("bucket", "start", "end", "_start", "_end"))


def uncovered_time(intervals: DataFrame, covered: DataFrame, by: Sequence[str], width: int = HOUR) -> DataFrame:
    """The parts of each interval outside ``covered``, with its other columns.

    ``covered`` is a result of :func:`covered_time` with the same entity and width.
    """
    taken = covered.groupBy(*by, "bucket").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_taken"))
    pieces = cut_at_buckets(intervals, width).join(taken, [*by, "bucket"], "left")
    inside = F.filter(F.coalesce("_taken", F.array().cast("array<struct<start:bigint,end:bigint>>")),
                      lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")))
    starts = F.concat(F.array("start"), F.transform(inside, lambda x: x["end"]))
    ends = F.concat(F.transform(inside, lambda x: x["start"]), F.array("end"))
    gaps = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda x: x["start"] < x["end"])
    rest = [c for c in intervals.columns if c not in ("start", "end")]
    return pieces.select(*rest, F.inline(gaps))
