"""Listening feeds from landed API responses: saved-track pages, scrobble
pages, top charts and now-playing status, plus payload quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from daybook.operators import payloads as P
from daybook.sources.sinks import sink_json_snapshot, sink_typed, write_quarantine
from daybook.session import run_folder
from daybook.tables import read_table

DEFAULT_AS_OF = "2025-01-01"

# Declared type of the saved-tracks table.
SAVED_TRACKS_SCHEMA = StructType([
    StructField("payload_id", LongType()), StructField("user_id", LongType()),
    StructField("added_at", TimestampType()), StructField("is_explicit", BooleanType()),
    StructField("track_name", StringType()), StructField("track_uri", StringType()),
    StructField("popularity", LongType()), StructField("album_name", StringType()),
    StructField("release_date", StringType()), StructField("artists", ArrayType(StringType())),
    StructField("pos", IntegerType())])

SNAPSHOT_FIELDS = ["track_name", "artist", "album", "image_url", "track_url", "is_playing"]
SCROBBLE_KEY = ["user_id", "datetime", "artist", "track", "album"]


def distinct_scrobbles(scrobbles: DataFrame) -> DataFrame:
    """One row per (user, time, artist, track, album): a play seen on several
    pages or fetches counts once; mbids come from any copy."""
    return (scrobbles.groupBy(*SCROBBLE_KEY)
            .agg(F.first("artist_mbid").alias("artist_mbid"), F.first("album_mbid").alias("album_mbid"),
                 F.first("track_mbid").alias("track_mbid")))


def _payloads(spark, tables):
    return read_table(spark, tables, "landed_payloads")


def flatten_saved_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Saved-track pages to typed rows."""
    return P.flatten_saved_tracks(_payloads(spark, tables))


def saved_tracks_load(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Cast saved-track rows to the declared schema, append them and read the table back."""
    target = target or run_folder(spark, "saved_tracks")
    sink_typed(P.flatten_saved_tracks(_payloads(spark, tables)), target, SAVED_TRACKS_SCHEMA)
    return spark.read.schema(SAVED_TRACKS_SCHEMA).parquet(target)


def flatten_scrobbles(spark: SparkSession, tables: str) -> DataFrame:
    """Scrobble pages to dated plays."""
    return P.flatten_scrobbles(_payloads(spark, tables)).drop("user_id")


def scrobble_history_load(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One scrobble history per user from every page, written as a table."""
    target = target or run_folder(spark, "scrobbles")
    history = distinct_scrobbles(P.flatten_scrobbles(_payloads(spark, tables)))
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def flatten_top_charts(spark: SparkSession, tables: str) -> DataFrame:
    """Top tracks, artists and albums with ranks and play counts."""
    return P.flatten_top_charts(_payloads(spark, tables))


def current_or_last_track(spark: SparkSession, tables: str) -> DataFrame:
    """Per user the track playing now, else the last one played."""
    return P.current_or_last_track(_payloads(spark, tables))


def listening_status_snapshot(spark: SparkSession, tables: str, target: str | None = None,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store each user's current-or-last track as one JSON document."""
    target = target or run_folder(spark, "status_snapshots")
    sink_json_snapshot(P.current_or_last_track(_payloads(spark, tables)), target, ["user_id"],
                       as_of, SNAPSHOT_FIELDS)
    return spark.read.parquet(target)


def flatten_structs(spark: SparkSession, tables: str) -> DataFrame:
    """Saved-track page items with every nested field as a dotted column; arrays kept whole."""
    docs = P.usable_payloads(_payloads(spark, tables), ["saved_tracks_page"])
    items = F.try_variant_get(F.col("doc"), "$.items",
                              f"array<struct<added_at:string,track:{P.TRACK_TYPE}>>")
    nested = docs.select("payload_id", F.posexplode(items).alias("pos", "item"))
    return P.flatten_structs(nested)


def payload_quarantine(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write payloads that cannot load to a quarantine table and read it back."""
    target = target or run_folder(spark, "payload_quarantine")
    payloads = _payloads(spark, tables)
    rows = payloads.select("payload_id", "source", "account", "fetched_at", "http_status",
                           P.payload_problem().alias("reason"))
    write_quarantine(rows, F.col("reason").isNotNull(), target)
    return spark.read.parquet(target)


# DuckDB statements over the raw tables, used to test the jobs above.

_DOCS = "SELECT * FROM landed_payloads WHERE source = '{src}' AND http_status = 200 AND json_valid(body)"

SAVED_TRACK_ROWS_SQL = f"""
WITH d AS ({_DOCS.format(src='saved_tracks_page')}),
i AS (SELECT payload_id, user_id, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS it,
             generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) - 1 AS pos FROM d)
SELECT payload_id, user_id,
  CAST(json_extract_string(it, '$.added_at') AS TIMESTAMPTZ) AS added_at,
  CAST(json_extract(it, '$.track.explicit') AS BOOLEAN) AS is_explicit,
  json_extract_string(it, '$.track.name') AS track_name,
  json_extract_string(it, '$.track.uri') AS track_uri,
  CAST(json_extract(it, '$.track.popularity') AS BIGINT) AS popularity,
  json_extract_string(it, '$.track.album.name') AS album_name,
  json_extract_string(it, '$.track.album.release_date') AS release_date,
  json_extract_string(it, '$.track.artists[*].name') AS artists,
  CAST(pos AS INTEGER) AS pos
FROM i
"""

SCROBBLE_ROWS_SQL = f"""
WITH d AS ({_DOCS.format(src='scrobble_page')}),
t AS (SELECT payload_id, user_id, unnest(CAST(json_extract(body, '$.recenttracks.track') AS JSON[])) AS t,
             generate_subscripts(CAST(json_extract(body, '$.recenttracks.track') AS JSON[]), 1) - 1 AS pos FROM d)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
  json_extract_string(t, '$.artist."#text"') AS artist, json_extract_string(t, '$.artist.mbid') AS artist_mbid,
  json_extract_string(t, '$.album."#text"') AS album, json_extract_string(t, '$.album.mbid') AS album_mbid,
  json_extract_string(t, '$.name') AS track, json_extract_string(t, '$.mbid') AS track_mbid,
  json_extract_string(t, '$.date.uts') AS timestamp,
  to_timestamp(CAST(json_extract_string(t, '$.date.uts') AS BIGINT)) AS datetime
FROM t WHERE json_extract(t, '$.date') IS NOT NULL AND json_type(json_extract(t, '$.date')) <> 'NULL'
"""

SCROBBLE_HISTORY_SQL = f"""
SELECT DISTINCT p.user_id, s.datetime, s.artist, s.track, s.album
FROM ({SCROBBLE_ROWS_SQL}) s JOIN landed_payloads p USING (payload_id)
"""

TOP_CHART_ROWS_SQL = """
WITH d AS (SELECT payload_id, user_id, source,
             CASE source WHEN 'top_tracks' THEN 'track' WHEN 'top_artists' THEN 'artist' ELSE 'album' END AS kind,
             CASE source WHEN 'top_tracks' THEN json_extract(body, '$.toptracks.track')
                         WHEN 'top_artists' THEN json_extract(body, '$.topartists.artist')
                         ELSE json_extract(body, '$.topalbums.album') END AS arr
           FROM landed_payloads
           WHERE source IN ('top_tracks', 'top_artists', 'top_albums') AND http_status = 200 AND json_valid(body)),
i AS (SELECT payload_id, user_id, kind, unnest(CAST(arr AS JSON[])) AS it,
             generate_subscripts(CAST(arr AS JSON[]), 1) AS rank FROM d)
SELECT payload_id, user_id, kind, CAST(rank AS INTEGER) AS rank, json_extract_string(it, '$.name') AS name,
  json_extract_string(it, '$.artist.name') AS artist,
  TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(it, '$.playcount')), '^[+-]?[0-9]+$')
           THEN trim(json_extract_string(it, '$.playcount')) END AS BIGINT) AS play_count
FROM i
"""

CURRENT_OR_LAST_SQL = """
WITH np AS (
  SELECT user_id, json_extract(body, '$.item') AS item FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM landed_payloads WHERE source = 'now_playing' AND http_status = 200 AND json_valid(body)) WHERE rn = 1),
rp AS (
  SELECT user_id, json_extract(body, '$.items[0].track') AS track FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM landed_payloads WHERE source = 'recent_plays' AND http_status = 200 AND json_valid(body)
      AND json_array_length(json_extract(body, '$.items')) > 0) WHERE rn = 1),
j AS (
  SELECT COALESCE(np.user_id, rp.user_id) AS user_id,
         (np.item IS NOT NULL AND json_type(np.item) <> 'NULL') AS is_playing,
         CASE WHEN np.item IS NOT NULL AND json_type(np.item) <> 'NULL' THEN np.item ELSE rp.track END AS t
  FROM np FULL OUTER JOIN rp ON np.user_id = rp.user_id)
SELECT user_id, json_extract_string(t, '$.name') AS track_name,
  json_extract_string(t, '$.artists[0].name') AS artist, json_extract_string(t, '$.album.name') AS album,
  json_extract_string(t, '$.album.images[0].url') AS image_url,
  json_extract_string(t, '$.external_urls.web') AS track_url, is_playing
FROM j WHERE t IS NOT NULL
"""

PAYLOAD_PROBLEMS_SQL = """
SELECT payload_id, source, account, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'status' WHEN body IS NULL THEN 'null_body' ELSE 'invalid_json' END AS reason
FROM landed_payloads WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body)
"""
