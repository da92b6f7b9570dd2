"""Saved places: the details cache, the place catalog, map markers, tags and
neighbourhood labels scraped from area pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from daybook.functions import clean_tags
from daybook.operators.nearest import nearest
from daybook.operators.skew import skew_split_join
from daybook.operators.documents import html_place_labels as place_labels
from daybook.sources.sinks import sink_csv
from daybook.session import run_folder
from daybook.tables import read_table

CATALOG_COLUMNS = ["user_id", "list_name", "place", "place_id", "name", "formatted_address", "types",
                   "lat", "lon", "rating", "price_level", "user_ratings_total", "website",
                   "rating_a", "rating_b", "note_a", "note_b", "times_visited"]
CACHE_COLUMNS = ["place_id", "query_name", "name", "formatted_address", "types", "lat", "lon",
                 "rating", "price_level", "user_ratings_total", "url", "website"]
MARKER_COLUMNS = ["user_id", "list_name", "place_id", "name", "lat", "lon", "rating",
                  "user_ratings_total", "rating_a", "rating_b", "note_a", "note_b", "times_visited"]
LABEL_SCHEMA = StructType([StructField("page_id", LongType()), StructField("item_no", IntegerType()),
                           StructField("name", StringType()), StructField("latitude", DoubleType()),
                           StructField("longitude", DoubleType()), StructField("votes", LongType())])

EARTH_RADIUS_KM = 6371.0


def successful_details(details: DataFrame) -> DataFrame:
    """Successful lookups, exact repeated rows once."""
    return details.filter(F.col("status") == "OK").dropDuplicates()


def catalog(saved: DataFrame, details: DataFrame) -> DataFrame:
    """Saved places joined to their details by exact name."""
    d = (successful_details(details).drop("status", "icon", "url")
         .withColumnRenamed("query_name", "place"))
    # A place saved by a large share of users joins map-side instead of in one task.
    return skew_split_join(saved, d, ["place"]).select(*CATALOG_COLUMNS)


def markers(cat: DataFrame) -> DataFrame:
    """Map-marker rows: '$' per whole price level and a star for a first rating of 4 or more."""
    level = F.col("price_level")
    whole = level.isNotNull() & ~F.isnan(level) & (level > 0) & (level == F.floor(level))
    price = F.coalesce(F.when(whole, F.repeat(F.lit("$"), level.try_cast("int"))), F.lit(""))
    rating = F.col("rating_a")
    starred = F.when(rating.isNull() | F.isnan(rating), F.lit(False)).otherwise(rating >= 4)
    return cat.select(*MARKER_COLUMNS, price.alias("price"), starred.alias("starred"))


def place_tags(details: DataFrame) -> DataFrame:
    """Cleaned, sorted tag list per successfully looked-up place."""
    d = details.filter((F.col("status") == "OK") & F.col("types").isNotNull())
    return (d.groupBy("place_id").agg(F.min("types").alias("types"))
            .select("place_id", clean_tags("types").alias("tags")))


def without_tags(cat: DataFrame, tags: DataFrame, excluded=("restaurant", "cafe")) -> DataFrame:
    """Catalogued places tagged with none of ``excluded``."""
    places = cat.groupBy("place_id").agg(F.min("name").alias("name"))
    bad = F.array(*[F.lit(t) for t in excluded])
    return (places.join(tags, "place_id")
            .filter(~F.arrays_overlap(F.col("tags"), bad))
            .select("place_id", "name", "tags"))


def uncached_names(saved: DataFrame, details: DataFrame) -> DataFrame:
    """Saved place names with no row in the details cache, each once."""
    names = saved.select("place").distinct()
    return names.join(details.select(F.col("query_name").alias("place")), "place", "left_anti")


def clean_cache(details: DataFrame) -> DataFrame:
    """One current row per place id: successful lookups only."""
    return details.filter(F.col("status") == "OK").dropDuplicates(["place_id"]).select(*CACHE_COLUMNS)


# Jobs over a folder of tables -------------------------------------------

def _saved(spark, tables):
    return read_table(spark, tables, "saved_places")


def _details(spark, tables):
    return read_table(spark, tables, "place_details")


def place_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Saved places with their looked-up details."""
    return catalog(_saved(spark, tables), _details(spark, tables))


def place_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Marker rows for the map."""
    return markers(place_catalog(spark, tables))


def clean_tags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned tag list per place."""
    return place_tags(_details(spark, tables))


def places_without_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued places that are neither restaurants nor cafes."""
    return without_tags(place_catalog(spark, tables), place_tags(_details(spark, tables)))


def tag_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned tag in use."""
    return place_tags(_details(spark, tables)).select(F.explode("tags").alias("tag")).distinct()


def uncached_place_names(spark: SparkSession, tables: str) -> DataFrame:
    """Saved names still to be looked up."""
    return uncached_names(_saved(spark, tables), _details(spark, tables))


def place_details_cache(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the cleaned details cache and read it back; failures stay out so they are retried."""
    target = target or run_folder(spark, "place_cache")
    clean_cache(_details(spark, tables)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def html_place_labels(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Neighbourhood labels with more than 15 votes, exported as CSV and read back."""
    target = target or run_folder(spark, "area_labels")
    pages = read_table(spark, tables, "scraped_pages").filter(F.col("http_status") == 200)
    sink_csv(place_labels(pages), target)
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(LABEL_SCHEMA).csv(target)


def on_earth(lat: str, lon: str) -> Column:
    """Whether latitude and longitude name a place; null and NaN don't."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def on_unit_sphere(lat: str, lon: str) -> Column:
    """A position as a point in space, so that places on both sides of the 180th meridian are close.

    Rounding gives the two names of a place on that meridian, and all names of a pole, the same point.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    return F.array(*[F.round(x, 15) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))])


def nearest_labels(places: DataFrame, labels: DataFrame) -> DataFrame:
    """Each different position of a place with the neighbourhood label nearest to it, and how far away that is.

    Positions are looked up once, however many places share them. Of labels at the same distance the one first
    on its page wins. Without any label the label's columns are null.
    """
    spots = places.where(on_earth("lat", "lon")).select("place_id", "lat", "lon").distinct()
    queries = spots.select("lat", "lon").distinct().select(F.struct("lat", "lon").alias("query"), on_unit_sphere("lat", "lon").alias("at"))
    points = (labels.where(on_earth("latitude", "longitude")).groupBy("page_id", "item_no", on_unit_sphere("latitude", "longitude").alias("at"))
              .agg(F.min(F.struct("name", "votes")).alias("label"))
              .select(F.struct("page_id", "item_no", "label").alias("point"), "at"))
    found = nearest(queries, points, dims=3).select(
        "query.lat", "query.lon", F.col("point.label.name").alias("neighbourhood"), "point.page_id", "point.item_no",
        F.col("point.label.votes").alias("votes"),
        (2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("distance") / 2, F.lit(1.0)))).alias("distance_km"))
    return spots.join(found, ["lat", "lon"], "left").select(
        "place_id", "lat", "lon", "neighbourhood", "page_id", "item_no", "votes", "distance_km")


def place_neighbourhoods(spark: SparkSession, tables: str) -> DataFrame:
    """The neighbourhood of every looked-up place."""
    return nearest_labels(_details(spark, tables).where("status = 'OK'"), html_place_labels(spark, tables))


# DuckDB statements over the raw tables, used to test the jobs above. NaN is
# recognised by its text form: stored NaNs need not have the canonical bits.

CATALOG_SQL = """
SELECT s.user_id, s.list_name, s.place, d.place_id, d.name, d.formatted_address, d.types, d.lat, d.lon,
       d.rating, d.price_level, d.user_ratings_total, d.website, s.rating_a, s.rating_b, s.note_a,
       s.note_b, s.times_visited
FROM saved_places s JOIN (SELECT DISTINCT * FROM place_details WHERE status = 'OK') d ON s.place = d.query_name
"""

MARKERS_SQL = f"""
SELECT user_id, list_name, place_id, name, lat, lon, rating, user_ratings_total, rating_a, rating_b,
  note_a, note_b, times_visited,
  CASE WHEN price_level > 0 AND lower(CAST(price_level AS VARCHAR)) NOT LIKE '%nan%'
            AND price_level = floor(price_level)
       THEN repeat('$', CAST(price_level AS INTEGER)) ELSE '' END AS price,
  CASE WHEN rating_a IS NULL OR lower(CAST(rating_a AS VARCHAR)) LIKE '%nan%' THEN false
       ELSE rating_a >= 4 END AS starred
FROM ({CATALOG_SQL}) c
"""

PLACE_TAGS_SQL = """
SELECT place_id, list_sort(list_filter(
         regexp_extract_all(MIN(types), '''([^'']*)''', 1),
         lambda x: x NOT IN ('establishment', 'point_of_interest', 'food'))) AS tags
FROM place_details WHERE status = 'OK' AND types IS NOT NULL GROUP BY place_id
"""

WITHOUT_TAGS_SQL = f"""
SELECT c.place_id, MIN(c.name) AS name, ANY_VALUE(t.tags) AS tags
FROM ({CATALOG_SQL}) c JOIN ({PLACE_TAGS_SQL}) t ON c.place_id = t.place_id
WHERE NOT list_has_any(t.tags, ['restaurant', 'cafe'])
GROUP BY c.place_id
"""

TAG_VOCABULARY_SQL = f"SELECT DISTINCT unnest(tags) AS tag FROM ({PLACE_TAGS_SQL}) t"

UNCACHED_NAMES_SQL = """
SELECT DISTINCT place FROM saved_places
WHERE place NOT IN (SELECT query_name FROM place_details)
"""


# Cached lookups --------------------------------------------------------------

DETAIL_REPLY_SCHEMA = ("struct<status:string,result:struct<place_id:string,name:string,"
                       "formatted_address:string,types:array<string>,url:string,website:string,"
                       "rating:double,price_level:double,user_ratings_total:bigint,"
                       "geometry:struct<location:struct<lat:double,lng:double>>>>")


def lookup_ids_cached(names: DataFrame, id_cache: DataFrame, candidates,
                      cache_path: str, batch_size: int = 100) -> DataFrame:
    """Resolve each saved name missing from the id cache once, keep its first
    candidate id, and append the new (place, place_id) rows to the cache.

    ``candidates`` is the lookup service: either its answer table ``(name,
    pos, candidate_id)`` or a callable that answers a list of names with such
    rows as a pandas frame, called once per batch of ``batch_size`` names.
    Names it cannot resolve stay uncached and are retried on the next run.
    Returns the rows appended.
    """
    from daybook.operators.enrich import batch_keys, enrich_batched, resolve_first_candidate, uncached
    from daybook.sources.sinks import sink_append
    todo = uncached(names, "place", id_cache, "place")
    if callable(candidates):
        replies = enrich_batched(batch_keys(todo, "place", batch_size), candidates,
                                 "name string, pos int, candidate_id string")
        staged_replies = cache_path.rstrip("/") + "/_candidates"
        replies.write.mode("overwrite").parquet(staged_replies)
        candidates = names.sparkSession.read.parquet(staged_replies)
    resolved = resolve_first_candidate(todo, "place", candidates)
    staged = cache_path.rstrip("/") + "/_new"
    resolved.write.mode("overwrite").parquet(staged)
    new = names.sparkSession.read.parquet(staged)
    sink_append(new, cache_path + "/ids")
    return new


def parse_detail_replies(replies: DataFrame) -> DataFrame:
    """Detail replies (JSON text per id) to cache rows: status OK only, the
    nested location lifted to lat and lon, the type list as a list literal."""
    r = replies.select("place_id", "query_name", F.from_json("reply", DETAIL_REPLY_SCHEMA).alias("r"))
    ok = r.filter(F.col("r.status") == "OK")
    types = F.concat(F.lit("["), F.concat_ws(", ", F.transform(
        "r.result.types", lambda t: F.concat(F.lit("'"), t, F.lit("'")))), F.lit("]"))
    return ok.select("place_id", "query_name", F.col("r.result.name").alias("name"),
                     F.col("r.result.formatted_address").alias("formatted_address"),
                     types.alias("types"),
                     F.col("r.result.geometry.location.lat").alias("lat"),
                     F.col("r.result.geometry.location.lng").alias("lon"),
                     F.col("r.result.rating").alias("rating"),
                     F.col("r.result.price_level").alias("price_level"),
                     F.col("r.result.user_ratings_total").alias("user_ratings_total"),
                     F.col("r.result.url").alias("url"), F.col("r.result.website").alias("website"))


def lookup_details_cached(ids: DataFrame, details_cache: DataFrame, fetch, cache_path: str) -> DataFrame:
    """Fetch details for ids missing from the details cache, keep successful
    replies and append them; failed lookups stay out so they are retried.

    ``fetch`` turns a DataFrame of ``(place_id, query_name)`` into replies
    ``(place_id, query_name, reply)``; it is called once per id. Returns the
    rows appended.
    """
    from daybook.sources.sinks import sink_append
    todo = ids.join(details_cache.select("place_id"), "place_id", "left_anti") \
        .dropDuplicates(["place_id"])
    staged = cache_path.rstrip("/") + "/_replies"
    fetch(todo).write.mode("overwrite").parquet(staged)
    rows = parse_detail_replies(ids.sparkSession.read.parquet(staged))
    sink_append(rows, cache_path + "/details")
    return ids.sparkSession.read.parquet(cache_path + "/details")
