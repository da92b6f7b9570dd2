"""Cached lookups and batched enrichment on small hand-built tables."""

import json

import pandas as pd
from pyspark.sql import functions as F

from daybook.operators.enrich import batch_keys, enrich_batched, resolve_first_candidate, uncached
from daybook.plans import places


def test_uncached_keys_once(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "k string")
    cache = spark.createDataFrame([("b",)], "key string")
    assert sorted(r.k for r in uncached(keys, "k", cache, "key").collect()) == ["a", "c"]


def test_first_candidate_wins(spark):
    names = spark.createDataFrame([("Cafe",), ("Nowhere",)], "place string")
    cands = spark.createDataFrame([("Cafe", 2, "id2"), ("Cafe", 1, "id1")], "name string, pos int, candidate_id string")
    got = [tuple(r) for r in resolve_first_candidate(names, "place", cands).collect()]
    assert got == [("Cafe", "id1")]


def test_lookup_ids_cached_extends_cache(spark, scratch):
    saved = spark.createDataFrame([("Cafe",), ("Cafe",), ("Known",), ("Nowhere",)], "place string")
    cache = spark.createDataFrame([("Known", "k1")], "place string, place_id string")
    cands = spark.createDataFrame([("Cafe", 1, "c1")], "name string, pos int, candidate_id string")
    new = places.lookup_ids_cached(saved, cache, cands, scratch)
    assert [tuple(r) for r in new.collect()] == [("Cafe", "c1")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/ids").collect()] == [("Cafe", "c1")]


def test_lookup_details_keeps_only_ok_replies(spark, scratch):
    ids = spark.createDataFrame([("p1", "One"), ("p2", "Two"), ("p1", "One"), ("p3", "Three")],
                                "place_id string, query_name string")
    cached = spark.createDataFrame([("p3",)], "place_id string")
    calls = []

    def fetch(todo):
        calls.append(sorted(r.place_id for r in todo.collect()))
        ok = {"status": "OK", "result": {"name": "One", "types": ["cafe", "food"],
                                         "geometry": {"location": {"lat": 1.5, "lng": -2.0}}}}
        replies = {"p1": json.dumps(ok), "p2": json.dumps({"status": "NOT_FOUND"})}
        return todo.withColumn("reply", F.udf(lambda i: replies[i])("place_id"))

    out = places.lookup_details_cached(ids, cached, fetch, scratch).collect()
    assert calls == [["p1", "p2"]]
    assert [(r.place_id, r.name, r.lat, r.lon, r.types) for r in out] == [("p1", "One", 1.5, -2.0, "['cafe', 'food']")]


def test_enrich_batched_calls_once_per_batch_and_drops_empty_replies(spark):
    keys = spark.createDataFrame([(f"u{i:03d}",) for i in range(250)], "uri string")
    batches = batch_keys(keys, "uri", 100, shards=4)

    def resolver(batch):
        # A made-up service: it knows only even-numbered keys.
        rows = [(k, float(int(k[1:]))) for k in batch if int(k[1:]) % 2 == 0]
        return pd.DataFrame(rows, columns=["uri", "value"]) if rows else None

    got = enrich_batched(batches, resolver, "uri string, value double", partitions=3).collect()
    assert len(got) == 125
    assert all(int(r.uri[1:]) % 2 == 0 and r.value == int(r.uri[1:]) for r in got)


def test_lookup_ids_with_a_callable_service(spark, scratch):
    saved = spark.createDataFrame([("Cafe",), ("Bar",), ("Nowhere",)], "place string")
    cache = spark.createDataFrame([], "place string, place_id string")

    def search(names):
        # A made-up search service: two candidates for each name it knows.
        known = {"Cafe": ["c1", "c2"], "Bar": ["b1"]}
        rows = [(n, i, c) for n in names for i, c in enumerate(known.get(n, []))]
        return pd.DataFrame(rows, columns=["name", "pos", "candidate_id"]).astype({"pos": "int32"})

    new = places.lookup_ids_cached(saved, cache, search, scratch)
    assert sorted(tuple(r) for r in new.collect()) == [("Bar", "b1"), ("Cafe", "c1")]
