"""Listening history: play counts, monthly winners, top lists, unsaved
favourites and audio-feature joins.

Plays are the largest table and track popularity is heavily skewed, so every
count is a hash aggregate whose partial phase collapses hot tracks before the
shuffle, and joins with the feature cache run on pre-aggregated play counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.functions import month_end, utc_date, week_ending_monday
from daybook.operators.antijoin import not_in
from daybook.operators.skew import skew_split_join
from daybook.operators.windows import latest_rows
from daybook.tables import read_table

PLAY_COLUMNS = ["ts", "user_id", "track_name", "artist_name", "album_name", "track_uri",
                "episode_name", "episode_show_name", "ms_played", "platform", "conn_country",
                "reason_start", "reason_end", "shuffle", "skipped", "offline", "incognito_mode"]

# Seven audio features describing how a track sounds, all on a 0..1 scale.
MOOD_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence"]

SAVED_FEATURE_COLUMNS = ["user_id", "track_name", "album_name", "release_date", "popularity",
                         "danceability", "energy", "key", "loudness", "mode", "speechiness",
                         "acousticness", "instrumentalness", "liveness", "valence", "tempo"]

DEFAULT_UNTIL = "2025-01-01 00:00:00"


def top_track_each_month(plays: DataFrame, by=("user_id",)) -> DataFrame:
    """Most played title per entity and 'YYYY-MM' month; all tied titles kept."""
    counts = (plays.groupBy(*by, F.date_format(utc_date("ts"), "yyyy-MM").alias("month"),
                            F.col("track_name").alias("song"))
              .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy(*by, "month").orderBy(F.col("plays").desc())
    return counts.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def play_spans(plays: DataFrame, plays_above: int = 15, by=("user_id",)) -> DataFrame:
    """First play, last play and count per (entity, title, URI) played often."""
    return (plays.groupBy(*by, F.col("track_name").alias("song"), "track_uri")
            .agg(F.min("ts").alias("min_"), F.max("ts").alias("max_"),
                 F.count(F.lit(1)).alias("c"))
            .filter(F.col("c") > plays_above))


def unsaved_favourites(spans: DataFrame, saved: DataFrame) -> DataFrame:
    """Spans whose URI and title are both NOT IN the user's saved tracks."""
    kept = not_in(spans, saved, "track_uri", "track_uri", by=["user_id"])
    kept = not_in(kept, saved, "song", "track_name", by=["user_id"])
    return kept.orderBy(F.col("c").desc())


def uris_without_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct non-null played URIs that are NOT IN the feature cache."""
    uris = plays.select(F.col("track_uri").alias("uri")).filter(F.col("uri").isNotNull()).distinct()
    return not_in(uris, features, "uri", "uri")


def best_artist_count_per_title(plays: DataFrame, k: int = 50) -> DataFrame:
    """Titles ranked by their best single-artist play count (not the sum)."""
    per_artist = (plays.filter(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull())
                  .groupBy("artist_name", "track_name").agg(F.count(F.lit(1)).alias("n")))
    per_title = per_artist.groupBy("track_name").agg(F.max("n").alias("plays"))
    return per_title.orderBy(F.col("plays").desc(), F.col("track_name")).limit(k)


def shifted_day(ts_col: str = "ts", shift_days: int = 7):
    return F.date_sub(utc_date(ts_col), shift_days)


def title_month_counts(plays: DataFrame, k: int = 20, shift_days: int = 7) -> DataFrame:
    """The k largest (title, month) counts, months labelled by their last day."""
    counts = (plays.filter(F.col("track_name").isNotNull())
              .groupBy("track_name", month_end(shifted_day("ts", shift_days)).alias("month_end"))
              .agg(F.count(F.lit(1)).alias("plays")))
    return counts.orderBy(F.col("plays").desc(), "track_name", "month_end").limit(k)


def plays_by_title(plays: DataFrame) -> DataFrame:
    """Plays per title (rows with a timestamp), fewest first."""
    return (plays.filter(F.col("track_name").isNotNull())
            .groupBy("track_name").agg(F.count("ts").alias("plays"))
            .orderBy("plays", "track_name"))


def plays_by_period(plays: DataFrame, shift_days: int = 7) -> DataFrame:
    """Plays per title per day, per week ending Monday and per month ending on
    its last day, all three grains from one aggregate."""
    d = shifted_day("ts", shift_days)
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("period")),
        F.struct(F.lit("week").alias("grain"), week_ending_monday(d).alias("period")),
        F.struct(F.lit("month").alias("grain"), month_end(d).alias("period")))
    return (plays.filter(F.col("track_name").isNotNull())
            .select("track_name", F.inline(periods))
            .groupBy("grain", "period", "track_name").agg(F.count(F.lit(1)).alias("plays")))


def latest_play_epochs(plays: DataFrame, offsets=("-06:00",), by=("user_id",)) -> DataFrame:
    """Latest play per entity as Unix seconds read in UTC, and for each fixed
    offset the epoch of the instant whose wall clock at that offset equals the
    UTC wall clock (no daylight saving); one row per zone."""
    latest = plays.groupBy(*by).agg(F.max("ts").alias("m"))
    utc_epoch = F.round(F.unix_micros("m").cast("decimal(20,0)") / F.lit(1_000_000), 0).cast("bigint")
    zones = [F.struct(F.lit("UTC").alias("zone"), utc_epoch.alias("epoch"))]
    for offset in offsets:
        sign = -1 if offset.startswith("-") else 1
        hh, mm = offset.lstrip("+-").split(":")
        shift = -sign * (int(hh) * 3600 + int(mm) * 60)
        zones.append(F.struct(F.lit(offset).alias("zone"), (utc_epoch + F.lit(shift)).alias("epoch")))
    return latest.select(*by, F.inline(F.array(*zones)))


def newest_plays(plays: DataFrame, n: int = 50, until: str = DEFAULT_UNTIL, by=("user_id",)) -> DataFrame:
    """Newest n plays per entity at or before ``until``; repeats are separate plays."""
    return latest_rows(plays, "ts", n, until, by).select(*PLAY_COLUMNS)


def saved_joined_features(saved: DataFrame, features: DataFrame, how: str = "inner") -> DataFrame:
    """Saved tracks with their audio features by exact URI."""
    f = features.select(F.col("uri").alias("track_uri"), "danceability", "energy", "key", "loudness",
                        "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
                        "tempo")
    # A track saved by a large share of users joins map-side instead of in one task.
    j = skew_split_join(saved, f, ["track_uri"], how)
    return j.select(*SAVED_FEATURE_COLUMNS, "track_uri")


def taste_profiles(plays: DataFrame, features: DataFrame, by=("user_id",)) -> DataFrame:
    """Per user, the play-weighted mean of the seven mood features.

    Plays are first counted per (user, URI) so the join with the feature
    cache sees one row per listened track instead of one per play; a hot
    track then costs one row per listener.
    """
    per_track = (plays.filter(F.col("track_uri").isNotNull())
                 .groupBy(*by, "track_uri").agg(F.count(F.lit(1)).alias("n")))
    f = features.distinct().select(F.col("uri").alias("track_uri"), *MOOD_FEATURES)
    # per_track is derived from all plays; finding hot tracks up front would
    # recompute it, so their skew is left to AQE's runtime split.
    j = per_track.join(f, ["track_uri"])
    sums = [F.sum(F.col("n") * F.col(c).cast("double")).alias(c) for c in MOOD_FEATURES]
    agg = j.groupBy(*by).agg(F.sum("n").alias("plays"), *sums)
    return agg.select(*by, "plays", *[(F.col(c) / F.col("plays")).alias(c) for c in MOOD_FEATURES])


def listeners_per_track_month(plays: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct listeners per (track_uri, month) from mergeable HLL sketches."""
    return (plays.filter(F.col("track_uri").isNotNull())
            .groupBy("track_uri", F.trunc(utc_date("ts"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("listeners")))


def day_streaks(days: DataFrame, by=("user_id",), date_col: str = "date") -> DataFrame:
    """Runs of consecutive days per entity: the longest (the earliest on ties)
    and the latest run, each with its first and last day.

    Distinct days are numbered per entity; a run is a set of days whose date
    minus its number is constant (gaps and islands). Windows hold one
    entity's days, never its raw rows.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(date_col)
    numbered = days.select(*by, date_col).distinct().withColumn("_rn", F.row_number().over(w))
    runs = (numbered.groupBy(*by, F.date_sub(date_col, F.col("_rn")).alias("_island"))
            .agg(F.min(date_col).alias("start"), F.max(date_col).alias("end"),
                 F.count(F.lit(1)).alias("days")))
    run = F.struct("days", "start", "end")
    longest = F.max_by(run, F.struct(F.col("days"), -F.unix_date("start")))
    latest = F.max_by(run, F.col("end"))
    return (runs.groupBy(*by).agg(longest.alias("l"), latest.alias("r"))
            .select(*by, F.col("l.days").alias("longest_days"), F.col("l.start").alias("longest_start"),
                    F.col("l.end").alias("longest_end"), F.col("r.days").alias("latest_days"),
                    F.col("r.start").alias("latest_start"), F.col("r.end").alias("latest_end")))


def listening_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Longest and latest runs of consecutive listening days per user."""
    plays = _plays(spark, tables).select("user_id", utc_date("ts").alias("date"))
    return day_streaks(plays)


def sessions_of_plays(plays: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Listening sessions per user and UTC day of the play's end.

    A play starts ``ms_played`` before its end time; a new session starts
    when a play begins more than ``gap_minutes`` after the previous play of
    the same user ended. Windows are partitioned by (user, day), so the
    busiest user is spread over their days; a session past midnight is split.
    """
    w = Window.partitionBy("user_id", "date").orderBy("end_us", "start_us")
    p = plays.select("user_id", utc_date("ts").alias("date"),
                     F.unix_micros("ts").alias("end_us"),
                     (F.unix_micros("ts") - F.col("ms_played") * F.lit(1000)).alias("start_us"),
                     "ms_played", "skipped")
    gap = F.col("start_us") - F.lag("end_us").over(w)
    new = (F.lag("end_us").over(w).isNull() | (gap > F.lit(int(gap_minutes * 60_000_000)))).cast("int")
    numbered = p.withColumn("_new", new).withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "date", "session_no")
            .agg(F.timestamp_micros(F.min("start_us")).alias("start"),
                 F.timestamp_micros(F.max("end_us")).alias("end"),
                 F.count(F.lit(1)).alias("tracks"),
                 (F.sum("ms_played") / F.lit(60000.0)).alias("minutes"),
                 F.count(F.when(F.col("skipped"), 1)).alias("skips")))


def listening_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Listening sessions per user with tracks, minutes and skips."""
    return sessions_of_plays(_plays(spark, tables))


# Jobs over a folder of tables -------------------------------------------

def _plays(spark, tables):
    return read_table(spark, tables, "plays")


def monthly_top_track(spark: SparkSession, tables: str) -> DataFrame:
    """Most played title per user and month, ties kept."""
    return top_track_each_month(_plays(spark, tables))


def distinct_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct track titles, null included."""
    return _plays(spark, tables).select("track_name").distinct()


def track_play_spans(spark: SparkSession, tables: str) -> DataFrame:
    """First and last play of tracks played more than 15 times per user."""
    return play_spans(_plays(spark, tables))


def frequent_not_saved(spark: SparkSession, tables: str) -> DataFrame:
    """Often played tracks the user has not saved, by URI nor by title."""
    return unsaved_favourites(play_spans(_plays(spark, tables)),
                              read_table(spark, tables, "saved_tracks"))


def missing_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Played track URIs with no audio-feature row."""
    return uris_without_features(_plays(spark, tables), read_table(spark, tables, "audio_features"))


def top_titles(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 titles with the highest single-artist play count."""
    return best_artist_count_per_title(_plays(spark, tables))


def top_track_months(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest title-month play counts after a 7-day shift."""
    return title_month_counts(_plays(spark, tables))


def plays_per_track(spark: SparkSession, tables: str) -> DataFrame:
    """Plays per title, fewest first."""
    return plays_by_title(_plays(spark, tables))


def plays_per_period(spark: SparkSession, tables: str) -> DataFrame:
    """Plays per title per day, week and month after a 7-day shift."""
    return plays_by_period(_plays(spark, tables))


def latest_epoch_union(spark: SparkSession, tables: str) -> DataFrame:
    """Latest play per user as epoch seconds in UTC and at a fixed UTC-6."""
    return latest_play_epochs(_plays(spark, tables))


def latest_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Newest 50 plays per user up to the cut-off."""
    return newest_plays(_plays(spark, tables))


def saved_with_features(spark: SparkSession, tables: str) -> DataFrame:
    """Saved tracks joined to their audio features."""
    return saved_joined_features(read_table(spark, tables, "saved_tracks"),
                                 read_table(spark, tables, "audio_features")).drop("track_uri")


def saved_by_tempo(spark: SparkSession, tables: str) -> DataFrame:
    """Every saved track with its features if any, slowest first, unmatched last."""
    j = saved_joined_features(read_table(spark, tables, "saved_tracks"),
                              read_table(spark, tables, "audio_features"), how="left")
    return j.drop("track_uri").orderBy(F.col("tempo").asc_nulls_last())


def user_taste_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Play-weighted mean mood features per user."""
    return taste_profiles(_plays(spark, tables), read_table(spark, tables, "audio_features"))


def approx_distinct_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct listeners per track and month."""
    return listeners_per_track_month(_plays(spark, tables))


def plays_column_peek(spark: SparkSession, tables: str, columns=("ts", "user_id", "track_uri"),
                      limit: int = 1) -> DataFrame:
    """Chosen columns of the play table with a row limit."""
    from daybook.sources.files import scan_parquet
    return scan_parquet(spark, f"{tables.rstrip('/')}/plays.parquet", list(columns), limit)


# DuckDB statements over the raw tables, used to test the jobs above.

_PDAY = "CAST((ts AT TIME ZONE 'UTC') AS DATE)"

TOP_TRACK_EACH_MONTH_SQL = f"""
SELECT user_id, month, song, plays FROM (
  SELECT user_id, strftime({_PDAY}, '%Y-%m') AS month, track_name AS song, COUNT(*) AS plays,
         rank() OVER (PARTITION BY user_id, strftime({_PDAY}, '%Y-%m') ORDER BY COUNT(*) DESC) AS r
  FROM plays GROUP BY 1, 2, 3) WHERE r = 1
"""

DISTINCT_TITLES_SQL = "SELECT DISTINCT track_name FROM plays"

PLAY_SPANS_SQL = """
SELECT user_id, track_name AS song, track_uri, MIN(ts) AS min_, MAX(ts) AS max_, COUNT(*) AS c
FROM plays GROUP BY 1, 2, 3 HAVING COUNT(*) > 15
"""

UNSAVED_FAVOURITES_SQL = f"""
SELECT s.* FROM ({PLAY_SPANS_SQL}) s
WHERE s.track_uri NOT IN (SELECT t.track_uri FROM saved_tracks t WHERE t.user_id = s.user_id)
  AND s.song NOT IN (SELECT t.track_name FROM saved_tracks t WHERE t.user_id = s.user_id)
"""

URIS_WITHOUT_FEATURES_SQL = """
SELECT DISTINCT track_uri AS uri FROM plays
WHERE track_uri IS NOT NULL AND track_uri NOT IN (SELECT uri FROM audio_features)
"""

BEST_ARTIST_COUNT_PER_TITLE_SQL = """
SELECT track_name, MAX(n) AS plays FROM (
  SELECT artist_name, track_name, COUNT(*) AS n FROM plays
  WHERE artist_name IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2)
GROUP BY 1 ORDER BY plays DESC, track_name LIMIT 50
"""

TITLE_MONTH_COUNTS_SQL = f"""
SELECT track_name, last_day({_PDAY} - 7) AS month_end, COUNT(*) AS plays
FROM plays WHERE track_name IS NOT NULL GROUP BY 1, 2
ORDER BY plays DESC, track_name, month_end LIMIT 20
"""

PLAYS_BY_TITLE_SQL = """
SELECT track_name, COUNT(ts) AS plays FROM plays WHERE track_name IS NOT NULL GROUP BY 1
"""

PLAYS_BY_PERIOD_SQL = f"""
WITH p AS (SELECT track_name, {_PDAY} - 7 AS d FROM plays WHERE track_name IS NOT NULL)
SELECT 'day' AS grain, d AS period, track_name, COUNT(*) AS plays FROM p GROUP BY 1, 2, 3
UNION ALL
SELECT 'week', CAST(d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS DATE), track_name, COUNT(*) FROM p GROUP BY 1, 2, 3
UNION ALL
SELECT 'month', last_day(d), track_name, COUNT(*) FROM p GROUP BY 1, 2, 3
"""

LATEST_PLAY_EPOCHS_SQL = """
WITH m AS (SELECT user_id, CAST(round(epoch_us(MAX(ts)) / 1000000.0) AS BIGINT) AS e FROM plays GROUP BY 1)
SELECT user_id, 'UTC' AS zone, e AS epoch FROM m
UNION ALL SELECT user_id, '-06:00', e + 21600 FROM m
"""

NEWEST_PLAYS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC) AS rn
  FROM plays WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn <= 50
"""

SAVED_JOINED_FEATURES_SQL = """
SELECT s.user_id, s.track_name, s.album_name, s.release_date, s.popularity, f.danceability, f.energy,
       f.key, f.loudness, f.mode, f.speechiness, f.acousticness, f.instrumentalness, f.liveness,
       f.valence, f.tempo
FROM saved_tracks s JOIN audio_features f ON s.track_uri = f.uri
"""

SAVED_BY_TEMPO_SQL = SAVED_JOINED_FEATURES_SQL.replace(" JOIN ", " LEFT JOIN ") + " ORDER BY tempo ASC NULLS LAST"

TASTE_PROFILES_SQL = """
WITH f AS (SELECT DISTINCT * FROM audio_features)
SELECT p.user_id, COUNT(*) AS plays,
  AVG(CAST(f.danceability AS DOUBLE)) AS danceability, AVG(CAST(f.energy AS DOUBLE)) AS energy,
  AVG(CAST(f.speechiness AS DOUBLE)) AS speechiness, AVG(CAST(f.acousticness AS DOUBLE)) AS acousticness,
  AVG(CAST(f.instrumentalness AS DOUBLE)) AS instrumentalness, AVG(CAST(f.liveness AS DOUBLE)) AS liveness,
  AVG(CAST(f.valence AS DOUBLE)) AS valence
FROM plays p JOIN f ON p.track_uri = f.uri GROUP BY 1
"""

LISTENERS_PER_TRACK_MONTH_SQL = f"""
SELECT track_uri, CAST(date_trunc('month', {_PDAY}) AS DATE) AS month, COUNT(DISTINCT user_id) AS listeners
FROM plays WHERE track_uri IS NOT NULL GROUP BY 1, 2
"""


def batch_keys(spark: SparkSession, tables: str, size: int = 100) -> DataFrame:
    """Missing track URIs packed into lookup batches of at most 100."""
    from daybook.operators.enrich import batch_keys as pack
    return pack(missing_keys(spark, tables), "uri", size)


#: Declared type of the feature cache.
FEATURE_SCHEMA = """uri string, id string, danceability decimal(38,18), energy decimal(38,18), key bigint,
    loudness decimal(38,18), mode bigint, speechiness decimal(38,18), acousticness decimal(38,18),
    instrumentalness decimal(38,18), liveness decimal(38,18), valence decimal(38,18), tempo decimal(38,18),
    type string, track_href string, analysis_url string, duration_ms bigint, time_signature bigint"""


def backfill_features(plays: DataFrame, cache_path: str, resolver, size: int = 100) -> DataFrame:
    """Look up features for played URIs missing from the cache, one resolver
    call per batch of ``size``, and append the replies to the same cache.

    Replies are written to a staging folder before they are appended, so a
    retried lookup task cannot add a row twice. Returns the appended rows;
    URIs without a reply are looked up again by the next run.
    """
    from daybook.operators.enrich import batch_keys as pack, enrich_batched
    from daybook.session import run_folder
    from daybook.sources.sinks import sink_typed
    spark = plays.sparkSession
    missing = uris_without_features(plays, spark.read.parquet(cache_path))
    staged = run_folder(spark, "feature_replies")
    enrich_batched(pack(missing, "uri", size), resolver, FEATURE_SCHEMA).write.parquet(staged)
    replies = spark.read.parquet(staged)
    sink_typed(replies, cache_path, replies.schema)
    return replies


def _play_schema():
    from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType
    kinds = {"ts": TimestampType(), "user_id": LongType(), "ms_played": LongType(),
             "shuffle": BooleanType(), "skipped": BooleanType(), "offline": BooleanType(),
             "incognito_mode": BooleanType()}
    return StructType([StructField(c, kinds.get(c, StringType())) for c in PLAY_COLUMNS])


# Declared type of the play table.
PLAY_SCHEMA = _play_schema()


def load_history_shards(spark: SparkSession, shards: str, target: str) -> int:
    """Read export shards under the declared play schema (failing on a shard
    whose columns differ), append them to the play table and return the row count."""
    from daybook.sources.files import read_declared
    from daybook.sources.sinks import sink_append
    return sink_append(read_declared(spark, shards, PLAY_SCHEMA), target)


def read_history_json(spark: SparkSession, glob: str) -> DataFrame:
    """Listening-history export shards in JSON under the declared play schema."""
    from daybook.sources.files import scan_json_shards
    return scan_json_shards(spark, glob, PLAY_SCHEMA, multi_line=False)


def listening_history_load(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Load the play export into a fresh play table and read it back."""
    from daybook.session import run_folder
    target = target or run_folder(spark, "play_history")
    load_history_shards(spark, f"{tables.rstrip('/')}/plays.parquet", target)
    return spark.read.schema(PLAY_SCHEMA).parquet(target)


ALL_PLAYS_SQL = "SELECT * FROM plays"

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_PDAY} AS date FROM plays),
n AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, MIN(date) AS s, MAX(date) AS e, COUNT(*) AS days FROM n GROUP BY user_id, island),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, s) AS k FROM r) WHERE k = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY e DESC) AS k FROM r) WHERE k = 1)
SELECT l.user_id, l.days AS longest_days, l.s AS longest_start, l.e AS longest_end,
       t.days AS latest_days, t.s AS latest_start, t.e AS latest_end
FROM l JOIN t USING (user_id)
"""

LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT user_id, {_PDAY} AS date, epoch_us(ts) AS end_us, epoch_us(ts) - ms_played * 1000 AS start_us,
                  ms_played, skipped FROM plays),
f AS (SELECT *, CASE WHEN lag(end_us) OVER w IS NULL OR start_us - lag(end_us) OVER w > 1800000000
                     THEN 1 ELSE 0 END AS is_new
      FROM p WINDOW w AS (PARTITION BY user_id, date ORDER BY end_us, start_us)),
n AS (SELECT *, SUM(is_new) OVER (PARTITION BY user_id, date ORDER BY end_us, start_us
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT user_id, date, session_no, make_timestamp(MIN(start_us)) AS start, make_timestamp(MAX(end_us)) AS "end",
       COUNT(*) AS tracks, SUM(ms_played) / 60000.0 AS minutes, COUNT(*) FILTER (WHERE skipped) AS skips
FROM n GROUP BY 1, 2, 3
"""
