"""Readers and writers: declared schemas, CSV stacking, JSON snapshots."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from daybook.operators import payloads as P
from daybook.plans import feeds, listening
from daybook.sources import files, sinks
from daybook.tables import read_table


def test_union_csv_folder_aligns_by_header(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("x,y\n1,2\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write('y,x,z\n3,4,"five, six"\n3,4,7\n')
    got = files.union_csv_folder(spark, folder)
    rows = sorted(tuple(r[c] for c in ("x", "y", "z")) for r in got.collect())
    assert rows == [("1", "2", None), ("4", "3", "7"), ("4", "3", "five, six")]


def test_json_shards_under_declared_schema(spark, data_root, scratch):
    plays = read_table(spark, os.path.join(data_root, "odd"), "plays")
    shards = f"{scratch}/shards"
    plays.repartition(3).write.json(shards)
    got = files.scan_json_shards(spark, shards, listening.PLAY_SCHEMA, multi_line=False)
    assert got.schema == listening.PLAY_SCHEMA
    assert got.count() == plays.count()
    assert got.exceptAll(plays.select(*listening.PLAY_COLUMNS)).count() == 0


def test_history_load_fails_on_mismatched_shard(spark, data_root, scratch):
    plays = read_table(spark, os.path.join(data_root, "odd"), "plays")
    bad = f"{scratch}/bad"
    plays.withColumn("extra", F.lit(1)).write.parquet(bad)
    with pytest.raises(ValueError):
        listening.load_history_shards(spark, bad, f"{scratch}/target")
    wrong_type = f"{scratch}/wrong"
    plays.withColumn("ms_played", F.col("ms_played").cast("string")).write.parquet(wrong_type)
    with pytest.raises(ValueError):
        listening.load_history_shards(spark, wrong_type, f"{scratch}/target")
    n = listening.load_history_shards(spark, os.path.join(data_root, "odd", "plays.parquet"), f"{scratch}/target")
    assert n == plays.count()


def test_cast_to_schema_rejects_unknown_columns(spark):
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    df = spark.createDataFrame([("1",)], "a string")
    out = sinks.cast_to_schema(df, schema)
    assert out.schema == schema and out.first() == (1, None)
    with pytest.raises(ValueError):
        sinks.cast_to_schema(spark.createDataFrame([(1, 2)], "a long, c long"), schema)


def test_json_snapshot_keeps_nulls_and_round_trips(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    snap = feeds.listening_status_snapshot(spark, tables, target=f"{scratch}/snap")
    src = {r.user_id: r.asDict() for r in P.current_or_last_track(read_table(spark, tables, "landed_payloads")).collect()}
    rows = snap.collect()
    assert len(rows) == len(src)
    for r in rows:
        doc = json.loads(r.doc)
        assert set(doc) == set(feeds.SNAPSHOT_FIELDS)
        want = {k: v for k, v in src[r.user_id].items() if k != "user_id"}
        assert doc == want
        assert r.as_of == dt.date(2025, 1, 1)


def test_quarantine_counts(spark, data_root, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, v string")
    counts = sinks.write_quarantine(df, F.col("v").isNull(), f"{scratch}/q")
    assert counts == {"good": 2, "bad": 1}
    assert [r.id for r in spark.read.parquet(f"{scratch}/q").collect()] == [2]


def test_flatten_structs_names_paths(spark):
    df = spark.createDataFrame([((1, (2, [3])),)], "s struct<a:int,b:struct<c:int,d:array<int>>>")
    out = P.flatten_structs(df)
    assert out.columns == ["s.a", "s.b.c", "s.b.d"]
    assert out.first() == (1, 2, [3])


def test_overwrite_partitions_replaces_only_present_ones(spark, scratch):
    target = f"{scratch}/parts"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "v long, p string")
    assert sinks.overwrite_partitions(first, target, ["p"]) == 2
    sinks.overwrite_partitions(spark.createDataFrame([(3, "a")], "v long, p string"), target, ["p"])
    got = sorted((r.p, r.v) for r in spark.read.parquet(target).collect())
    assert got == [("a", 3), ("b", 2)]


def test_union_csv_folder_strips_a_byte_order_mark(spark, scratch):
    folder = f"{scratch}/bom"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8-sig") as f:
        f.write("name,n\nx,1\n")
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as f:
        f.write("n,name\n2,y\n")
    got = sorted((r.name, r.n) for r in files.union_csv_folder(spark, folder).collect())
    assert got == [("x", "1"), ("y", "2")]


def test_jdbc_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        files.scan_jdbc(spark, "jdbc:none://host/db", "events", partition_column="id")


def test_read_declared_accepts_matching_and_rejects_missing_columns(spark, scratch):
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    spark.createDataFrame([(1, "x")], "a long, b string").write.parquet(f"{scratch}/ok")
    spark.createDataFrame([(1,)], "a long").write.parquet(f"{scratch}/short")
    assert files.read_declared(spark, f"{scratch}/ok", schema).collect() == [(1, "x")]
    with pytest.raises(ValueError):
        files.read_declared(spark, f"{scratch}/short", schema)
