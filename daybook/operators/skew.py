"""Joins that deal a hot key's rows over many tasks.

When one key holds a large share of the rows (a hit track, a popular place), a
shuffle join sends all of them to one task. Here every key above a small share of
the left side gets a number of salts that follows from its row count. Its left
rows are dealt over the salts and its right rows repeated for each, so no task
gets more than that share, however large the key is on either side.

Counting the keys costs one aggregate over the left side, so this fits joins
whose left side is a table scan. A left side that is itself an expensive
aggregate would be computed twice; there AQE's runtime split is the better tool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

#: Share of the left rows that one task may get from a single key.
SHARE = 0.001


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = SHARE) -> DataFrame:
    """Keys above ``share`` of the rows with ``_salts``, the parts to split each into.

    At most ``1 / share`` keys can hold that much, whatever the size of the table.
    """
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    part = counts.agg(F.sum("_n") * F.lit(share)).scalar()
    return counts.filter(F.col("_n") > part).select(*keys, F.ceil(F.col("_n") / part).cast("int").alias("_salts"))


def skew_split_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                    share: float = SHARE, detect_on: DataFrame | None = None) -> DataFrame:
    """``left.join(right, keys, how)`` with the hot keys of ``left`` salted.

    ``how`` must keep the left side's rows intact ("inner" or "left"); both
    sides name the keys alike. ``detect_on`` counts keys on a cheaper frame
    with the same key distribution (for example the raw rows ``left`` was
    de-duplicated from).
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins split by left-side keys")
    keys = list(keys)
    hot = F.broadcast(hot_keys(left if detect_on is None else detect_on, keys, share))
    salts = F.coalesce("_salts", F.lit(1))
    dealt = left.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*left.columns).cast("long"), salts).cast("int"))
    repeated = right.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return dealt.drop("_salts").join(repeated.drop("_salts"), [*keys, "_salt"], how).drop("_salt")
