"""SQL ``NOT IN`` semantics on top of anti joins.

``left_anti`` keeps a row when the right side holds a null or the left key is
null; ``NOT IN`` does not. The null cases are decided from a one-row (or
one-row-per-group) summary of the right side, so no side is broadcast
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def not_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
           by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is ``NOT IN`` ``right.right_col``.

    With ``by`` the subquery is correlated on those columns: each group of
    ``left`` is tested against the same group of ``right`` only.
    """
    by = list(by)
    values = right.select(*by, F.col(right_col).alias("_v"))
    # A left join to the distinct non-null values, keeping misses, instead of
    # a plain anti join: Catalyst pushes anti joins below aggregates, which
    # would make a de-duplicated left side probe with every raw row.
    probe = (values.filter(F.col("_v").isNotNull()).distinct()
             .withColumnRenamed("_v", "_probe").withColumn("_hit", F.lit(True)))
    for b in by:
        probe = probe.withColumnRenamed(b, f"_by_{b}")
    cond = [left[b] == probe[f"_by_{b}"] for b in by] + [left[left_col] == probe["_probe"]]
    kept = (left.join(probe, cond, "left").filter(F.col("_hit").isNull())
            .drop("_hit", "_probe", *[f"_by_{b}" for b in by]))
    summary = values.groupBy(*by).agg(
        (F.count(F.lit(1)) > 0).alias("_any"),
        F.max(F.col("_v").isNull()).alias("_has_null"))
    if by:
        # One summary row per group. The left side is usually derived (an
        # aggregate), so a hot group is left to AQE's runtime skew split rather
        # than found by recomputing the left side.
        kept = kept.join(summary, by, "left")
    else:
        # An ungrouped aggregate is one row: read it as two scalar subqueries.
        kept = (kept.withColumn("_any", summary.select("_any").scalar())
                .withColumn("_has_null", summary.select("_has_null").scalar()))
    any_right = F.coalesce(F.col("_any"), F.lit(False))
    passes = ~any_right | (F.col(left_col).isNotNull() & ~F.coalesce(F.col("_has_null"), F.lit(False)))
    return kept.filter(passes).drop("_any", "_has_null")
