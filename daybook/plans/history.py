"""Whole listening histories: exports and scrobbles as one, and each year in review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.functions import utc_date
from daybook.functions.numbers import strip_ws
from daybook.plans.feeds import SCROBBLE_HISTORY_SQL, scrobble_history_load
from daybook.session import run_folder
from daybook.tables import read_table

#: A scrobble and an exported play of the same track are one play if they began at most this far apart.
SAME_PLAY_SECONDS = 120
#: Length of a time slot in which they are looked for, as a multiple of that.
SLOT = 30


def distinct_plays(plays: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every play; rows of ``plays`` that are equal in all their columns count once.

    Two 64-bit hashes stand for the whole row, so the shuffle carries no other column. They also
    take in which values are null, because a hash passes over nulls.
    """
    nulls = [F.isnull(c) for c in plays.columns]
    hashes = [F.xxhash64(F.lit(i), *plays.columns, *nulls).alias(f"_hash{i}") for i in range(2)]
    return plays.select(*columns, *hashes).distinct().drop("_hash0", "_hash1")


def _plain(name: str) -> Column:
    return F.lower(strip_ws(name))


def unexported(scrobbles: DataFrame, exported: DataFrame, seconds: int = SAME_PLAY_SECONDS) -> DataFrame:
    """Scrobbles without an exported play of the same user, artist and title that began at most ``seconds`` before or after.

    Time is cut into slots. An exported play stands in each slot it reaches, so the join has equal
    keys and a track on repeat spreads over its slots. These are long enough that few plays reach
    a second one. Repeated rows of either side do no harm.
    """
    reach = seconds * 1_000_000
    slot = lambda micros: F.floor(micros / F.lit(SLOT * reach))
    began = F.unix_micros("started_at")
    plays = (exported.dropna(subset=["user_id", "artist", "track", "started_at"])
             .select(F.col("user_id").alias("_user"), _plain("artist").alias("_artist"), _plain("track").alias("_track"), began.alias("_began"))
             .withColumn("_slot", F.explode(F.array_distinct(F.array(slot(F.col("_began") - reach), slot(F.col("_began") + reach))))))
    same = ((F.col("user_id") == F.col("_user")) & (_plain("artist") == F.col("_artist")) & (_plain("track") == F.col("_track"))
            & (slot(began) == F.col("_slot")) & (F.abs(began - F.col("_began")) <= reach))
    return scrobbles.join(plays, same, "left_anti")


def merge_histories(plays: DataFrame, scrobbles: DataFrame) -> DataFrame:
    """Every exported play of a track, and the scrobbles that the export lacks.

    Repeated rows of the export count once. An exported play began ``ms_played`` before its ``ts``.
    """
    tracks = plays.where("track_name is not null")
    shown = [F.col("user_id"), F.timestamp_micros(F.unix_micros("ts") - F.col("ms_played") * 1000).alias("started_at"),
             F.col("artist_name").alias("artist"), F.col("track_name").alias("track"), F.col("album_name").alias("album"),
             F.col("track_uri"), F.col("ms_played").cast("long").alias("ms_played")]
    exported = distinct_plays(tracks, *shown).withColumn("source", F.lit("export"))
    heard = scrobbles.select("user_id", F.col("datetime").alias("started_at"), "artist", "track", "album",
                             F.lit(None).cast("string").alias("track_uri"), F.lit(None).cast("long").alias("ms_played"),
                             F.lit("scrobble").alias("source"))
    return exported.unionByName(unexported(heard, tracks.select(*shown)))


def complete_listening_history(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One history per user in which export and scrobbles fill each other's gaps; a rerun replaces the table."""
    target = target or run_folder(spark, "complete_history")
    merged = merge_histories(read_table(spark, tables, "plays"), scrobble_history_load(spark, tables))
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def years_in_review(plays: DataFrame) -> DataFrame:
    """Totals, favourites, new artists and the busiest day per user and year (UTC).

    Each play counts for its day, artist and title. All three kinds are summed in one shuffle
    after a partial sum, so no user's raw plays meet in one task. Repeated rows don't change how
    many tracks and new artists there are, so these are counted from only the columns they need.
    Ties go to the first name in code-point order, or to the earliest day.
    """
    date = utc_date("ts")
    named = {"day": F.col("date").cast("string"), "artist": F.col("artist_name"), "title": F.col("track_name")}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in named.items()])
    sums = (distinct_plays(plays, "user_id", date.alias("date"), "ms_played", "artist_name", "track_name")
            .select("user_id", F.year("date").alias("year"), "ms_played", F.inline(kinds)).where("name is not null")
            .groupBy("user_id", "kind", "name", "year").agg(F.sum("ms_played").alias("ms"), F.count("*").alias("n")))
    tracks = (plays.where("track_uri is not null").select("user_id", F.year(date).alias("year"), "track_uri").distinct()
              .select("user_id", "year", F.lit("track").alias("kind")))
    # An artist is new in the first of their years.
    debuts = (plays.where("artist_name is not null").groupBy("user_id", "artist_name").agg(F.min(F.year(date)).alias("year"))
              .where("year is not null").select("user_id", "year", F.lit("debut").alias("kind")))
    years = sums.unionByName(tracks, allowMissingColumns=True).unionByName(debuts, allowMissingColumns=True)
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    first_by = lambda kind, size: F.min(of(kind, F.struct((-F.col(size)).alias("size"), "name")))["name"]
    return years.groupBy("user_id", "year").agg(
        F.sum(of("day", F.col("n"))).alias("plays"), (F.sum(of("day", F.col("ms"))) / F.lit(60000.0)).alias("minutes"),
        F.count_if(F.col("kind") == "track").alias("tracks"), F.count_if(F.col("kind") == "artist").alias("artists"),
        first_by("artist", "ms").alias("top_artist"), first_by("title", "n").alias("top_track"),
        F.count_if(F.col("kind") == "debut").alias("new_artists"),
        first_by("day", "ms").cast("date").alias("busiest_date"))


def listening_year_review(spark: SparkSession, tables: str) -> DataFrame:
    return years_in_review(read_table(spark, tables, "plays"))


# DuckDB statements over the raw tables, used to test the jobs above.

COMPLETE_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM plays WHERE track_name IS NOT NULL),
x AS (SELECT user_id, ts - to_milliseconds(ms_played) AS started_at, artist_name AS artist, track_name AS track,
             album_name AS album, track_uri, CAST(ms_played AS BIGINT) AS ms_played, 'export' AS source FROM e),
s AS ({SCROBBLE_HISTORY_SQL})
SELECT * FROM x UNION ALL
SELECT user_id, datetime, artist, track, album, NULL, NULL, 'scrobble' FROM s
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.user_id = s.user_id AND lower(trim(x.artist)) = lower(trim(s.artist))
                  AND lower(trim(x.track)) = lower(trim(s.track))
                  AND abs(epoch_us(x.started_at) - epoch_us(s.datetime)) <= {SAME_PLAY_SECONDS}000000)
"""

YEAR_REVIEW_SQL = """
WITH p AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, year(ts AT TIME ZONE 'UTC') AS year FROM (SELECT DISTINCT * FROM plays)),
a AS (SELECT user_id, year, artist_name, SUM(ms_played) AS ms FROM p WHERE artist_name IS NOT NULL GROUP BY ALL),
t AS (SELECT user_id, year, track_name, COUNT(*) AS n FROM p WHERE track_name IS NOT NULL GROUP BY ALL),
d AS (SELECT user_id, year, date, SUM(ms_played) AS ms FROM p GROUP BY ALL),
f AS (SELECT user_id, artist_name, MIN(year) AS year FROM a GROUP BY ALL)
SELECT user_id, CAST(year AS INTEGER) AS year, COUNT(*) AS plays, SUM(ms_played) / 60000.0 AS minutes,
  COUNT(DISTINCT track_uri) AS tracks, COUNT(DISTINCT artist_name) AS artists,
  (SELECT artist_name FROM a WHERE a.user_id = p.user_id AND a.year = p.year ORDER BY ms DESC, artist_name LIMIT 1) AS top_artist,
  (SELECT track_name FROM t WHERE t.user_id = p.user_id AND t.year = p.year ORDER BY n DESC, track_name LIMIT 1) AS top_track,
  (SELECT COUNT(*) FROM f WHERE f.user_id = p.user_id AND f.year = p.year) AS new_artists,
  (SELECT date FROM d WHERE d.user_id = p.user_id AND d.year = p.year ORDER BY ms DESC, date LIMIT 1) AS busiest_date
FROM p GROUP BY user_id, year
"""
