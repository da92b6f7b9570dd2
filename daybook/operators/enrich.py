"""Enrichment through lookup services, with a cache table in front.

Keys already in the cache are never looked up again; each new key is looked
up once. A resolver is either a DataFrame (a lookup table joined on the key)
or a Python callable that answers one batch of keys, run with
``mapInPandas`` so that the partition count bounds the number of concurrent
calls. Replies are stored before they are used, so a retried task that calls
a resolver again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from daybook.shipping import ship_by_value

ship_by_value(__name__)


def batch_keys(keys: DataFrame, key: str, size: int = 100, shards: int | None = None) -> DataFrame:
    """Pack distinct keys into batches of at most ``size``: ``(batch_no, keys)``.

    Every batch but the last is full, so there are ceil(n / size) batches.
    Keys are hashed into ``shards`` (by default the shuffle partition count)
    and numbered within each shard; shard
    offsets come from a window over the per-shard counts (one row per shard),
    so no task ever numbers all keys.
    """
    if shards is None:
        shards = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = keys.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    k = k.withColumn("_shard", F.pmod(F.xxhash64("k"), F.lit(shards)))
    k = k.withColumn("_rn", F.row_number().over(Window.partitionBy("_shard").orderBy("k")))
    counts = k.groupBy("_shard").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_shard",
        (F.sum("_n").over(Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # At most ``shards`` rows: a bounded broadcast.
    numbered = k.join(F.broadcast(offsets), "_shard")
    g = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn") - 1
    return (numbered.groupBy(F.floor(g / F.lit(size)).cast("bigint").alias("batch_no"))
            .agg(F.sort_array(F.collect_list("k")).alias("keys")))


def enrich_batched(batches: DataFrame, resolver: Callable[[list], pd.DataFrame], schema: str,
                   partitions: int | None = None) -> DataFrame:
    """Call ``resolver`` once per batch of keys; rows it returns are typed by
    ``schema`` and null replies are dropped by the resolver itself."""
    if partitions:
        batches = batches.repartition(partitions, "batch_no")

    def call(frames):
        for pdf in frames:
            for keys in pdf["keys"]:
                reply = resolver(list(keys))
                if reply is not None and len(reply):
                    yield reply

    return batches.mapInPandas(call, schema)


def uncached(keys: DataFrame, key: str, cache: DataFrame, cache_key: str) -> DataFrame:
    """Distinct non-null keys that the cache does not hold."""
    k = keys.select(F.col(key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return k.join(cache.select(F.col(cache_key).alias(key)), key, "left_anti")


def resolve_first_candidate(names: DataFrame, name_col: str, candidates: DataFrame) -> DataFrame:
    """Join names with a candidate table ``(name, pos, candidate_id)`` and keep
    the first candidate of each name; names without one stay unresolved."""
    first = (candidates.groupBy("name")
             .agg(F.min_by("candidate_id", "pos").alias("place_id")))
    return names.join(first, names[name_col] == first["name"]).select(
        names[name_col].alias("place"), "place_id")


def extend_cache(cache_path: str, rows: DataFrame) -> int:
    """Append resolved rows to the cache and return how many were added."""
    from daybook.sources.sinks import sink_append
    return sink_append(rows, cache_path)
