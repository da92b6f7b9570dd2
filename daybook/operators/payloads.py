"""Landed API responses to typed rows.

Each landed row holds one JSON document. A document is used only when the
fetch succeeded (HTTP 200) and the body parses as one JSON value; it is
parsed once into a VARIANT and fields are lifted with typed paths, so the
whole flattening stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from daybook.functions import json_value, seconds_to_timestamp, strip_ws, utc_date

PAYLOAD_META = ["payload_id", "user_id", "account", "fetched_at"]


def usable_payloads(payloads: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Payloads of the given sources that loaded: status 200 and a parseable body.

    The source and status filters reach the Parquet scan.
    """
    kept = payloads.filter(F.col("source").isin(list(sources)) & (F.col("http_status") == 200)
                           & F.col("body").isNotNull())
    return kept.withColumn("doc", json_value("body")).filter(F.col("doc").isNotNull())


def payload_problem() -> Column:
    """Why a payload cannot load: 'status', 'null_body', 'invalid_json', or null when it loads."""
    return (F.when(F.col("http_status") != 200, F.lit("status"))
            .when(F.col("body").isNull(), F.lit("null_body"))
            .when(json_value("body").isNull(), F.lit("invalid_json")))


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot load, with the reason."""
    return (payloads.select("payload_id", "source", "account", "fetched_at", "http_status",
                            payload_problem().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _get(path: str, type_: str) -> Column:
    return F.try_variant_get(F.col("doc"), path, type_)


# Contribution calendars --------------------------------------------------

CALENDAR_WEEKS = "$.data.user.contributionsCollection.contributionCalendar.weeks"
CALENDAR_WEEKS_TYPE = "array<struct<contributionDays:array<struct<date:string,contributionCount:bigint>>>>"


def flatten_calendar(payloads: DataFrame) -> DataFrame:
    """Weeks, then days, of contribution calendars: one row per payload and day."""
    docs = usable_payloads(payloads, ["contribution_calendar"])
    # A week without its day list must not null out the whole payload's days.
    weeks = F.filter(F.transform(_get(CALENDAR_WEEKS, CALENDAR_WEEKS_TYPE), lambda w: w["contributionDays"]),
                     lambda d: d.isNotNull())
    days = F.flatten(weeks)
    return (docs.select(*PAYLOAD_META, F.explode(days).alias("d"))
            .select(*PAYLOAD_META, F.try_to_date(F.col("d.date"), "yyyy-MM-dd").alias("date"),
                    F.col("d.contributionCount").alias("contributions")))


SUBMISSION_CALENDAR = "$.data.matchedUser.submissionCalendar"


def flatten_epoch_map(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """Submission calendars (JSON text of epoch seconds to counts) as dated rows.

    When several entries of one document fall on one date, the one that comes
    last in the document wins (document order is kept by parsing to a map).
    """
    docs = usable_payloads(payloads, ["submission_calendar"])
    text = _get(SUBMISSION_CALENDAR, "string")
    docs = docs.select(*PAYLOAD_META, text.alias("cal")).filter(json_value("cal").isNotNull())
    entries = docs.select(*PAYLOAD_META, F.posexplode(F.from_json("cal", "map<string,bigint>")))
    instant = seconds_to_timestamp(strip_ws("key").try_cast("bigint"))
    local = instant if tz.upper() == "UTC" else F.from_utc_timestamp(instant, tz)
    return (entries.select(*PAYLOAD_META, utc_date(local).alias("date"), "pos", "value")
            .filter(F.col("date").isNotNull())
            .groupBy("payload_id", "user_id", "account", "fetched_at", "date")
            .agg(F.max_by("value", "pos").alias("count")))


# Web traffic ---------------------------------------------------------------

TRAFFIC_GROUPS = "$.data.viewer.accounts[0].httpRequests1dGroups"
TRAFFIC_TOTALS = [("bytes", "bytes"), ("cached_bytes", "cachedBytes"),
                  ("cached_requests", "cachedRequests"), ("encrypted_bytes", "encryptedBytes"),
                  ("encrypted_requests", "encryptedRequests"), ("page_views", "pageViews"),
                  ("requests", "requests"), ("threats", "threats")]
TRAFFIC_COLUMNS = [name for name, _ in TRAFFIC_TOTALS] + ["uniques"]

# Per-day breakdown arrays: dimension, array field, key field, field read as requests.
TRAFFIC_BREAKDOWNS = [
    ("browser", "browserMap", "uaBrowserFamily", "pageViews"),
    ("http_version", "clientHTTPVersionMap", "clientHTTPProtocol", "requests"),
    ("tls", "clientSSLMap", "clientSSLProtocol", "requests"),
    ("content_type", "contentTypeMap", "edgeResponseContentTypeName", "requests"),
    ("country", "countryMap", "clientCountryName", "requests"),
    ("ip_class", "ipClassMap", "ipType", "requests"),
    ("status", "responseStatusMap", "edgeResponseStatus", "requests"),
    ("threat_path", "threatPathingMap", "threatPathingName", "requests"),
]


def _traffic_group_type(with_breakdowns: bool) -> str:
    sums = [f"{src}:bigint" for _, src in TRAFFIC_TOTALS]
    if with_breakdowns:
        for _, arr, key, req in TRAFFIC_BREAKDOWNS:
            fields = {key: "string", "requests": "bigint", "bytes": "bigint", "threats": "bigint",
                      req: "bigint"}
            body = ",".join(f"{k}:{v}" for k, v in fields.items())
            sums.append(f"{arr}:array<struct<{body}>>")
    return ("array<struct<dimensions:struct<date:string>,uniq:struct<uniques:bigint>,"
            f"sum:struct<{','.join(sums)}>>>")


def _traffic_days(payloads: DataFrame, with_breakdowns: bool) -> DataFrame:
    docs = usable_payloads(payloads, ["traffic_daily"])
    groups = _get(TRAFFIC_GROUPS, _traffic_group_type(with_breakdowns))
    return (docs.select(*PAYLOAD_META, F.explode(groups).alias("g"))
            .withColumn("date", F.try_to_date(F.col("g.dimensions.date"), "yyyy-MM-dd")))


def flatten_traffic(payloads: DataFrame) -> DataFrame:
    """Daily traffic groups of the first account: one row per payload and day."""
    days = _traffic_days(payloads, with_breakdowns=False)
    totals = [F.col(f"g.sum.{src}").alias(name) for name, src in TRAFFIC_TOTALS]
    return days.select("payload_id", "user_id", "account", "fetched_at", "date", *totals,
                       F.col("g.uniq.uniques").alias("uniques"))


def flatten_traffic_breakdowns(payloads: DataFrame) -> DataFrame:
    """The eight per-day breakdown arrays as one long table, one explode."""
    days = _traffic_days(payloads, with_breakdowns=True)
    parts = []
    def shape(dim, key, req):
        def to_row(x, i):
            return F.struct(F.lit(dim).alias("dimension"), i.alias("pos"), x[key].alias("key"),
                            x[req].alias("requests"), x["bytes"].alias("bytes"),
                            x["threats"].alias("threats"))
        return to_row

    for dim, arr, key, req in TRAFFIC_BREAKDOWNS:
        items = F.transform(F.col(f"g.sum.{arr}"), shape(dim, key, req))
        parts.append(F.coalesce(items, F.array().cast(
            "array<struct<dimension:string,pos:int,key:string,requests:bigint,bytes:bigint,threats:bigint>>")))
    return days.select("payload_id", "account", "date", F.inline(F.concat(*parts)))


# Listening payloads ----------------------------------------------------------

TRACK_TYPE = ("struct<name:string,uri:string,explicit:boolean,popularity:bigint,"
              "album:struct<name:string,release_date:string,images:array<struct<url:string>>>,"
              "artists:array<struct<name:string>>,external_urls:struct<web:string>>")


def flatten_saved_tracks(payloads: DataFrame) -> DataFrame:
    """Saved-track pages to typed rows; artist names kept in order, every page kept."""
    docs = usable_payloads(payloads, ["saved_tracks_page"])
    items = _get("$.items", f"array<struct<added_at:string,track:{TRACK_TYPE}>>")
    rows = docs.select("payload_id", "user_id", F.posexplode(items).alias("pos", "it"))
    t = F.col("it.track")
    return rows.select(
        "payload_id", "user_id",
        F.col("it.added_at").try_cast("timestamp").alias("added_at"),
        t["explicit"].alias("is_explicit"), t["name"].alias("track_name"),
        t["uri"].alias("track_uri"), t["popularity"].alias("popularity"),
        t["album"]["name"].alias("album_name"), t["album"]["release_date"].alias("release_date"),
        F.transform(t["artists"], lambda a: a["name"]).alias("artists"),
        F.col("pos").cast("int").alias("pos"))


SCROBBLE_TYPE = ("array<struct<name:string,mbid:string,artist:struct<`#text`:string,mbid:string>,"
                 "album:struct<`#text`:string,mbid:string>,date:struct<uts:string>>>")


def flatten_scrobbles(payloads: DataFrame, max_pages: int = 0) -> DataFrame:
    """Scrobble pages to one row per dated play; the undated now-playing entry
    is dropped. ``max_pages`` > 0 keeps only pages numbered up to it."""
    docs = usable_payloads(payloads, ["scrobble_page"])
    if max_pages > 0:
        page = strip_ws(_get("$.recenttracks['@attr'].page", "string")).try_cast("int")
        docs = docs.filter(page <= max_pages)
    rows = docs.select("payload_id", "user_id",
                       F.posexplode(_get("$.recenttracks.track", SCROBBLE_TYPE)).alias("pos", "t"))
    rows = rows.filter(F.col("t.date").isNotNull())
    uts = F.col("t.date.uts")
    return rows.select(
        "payload_id", "user_id", F.col("pos").cast("int").alias("pos"),
        F.col("t.artist").getField("#text").alias("artist"), F.col("t.artist.mbid").alias("artist_mbid"),
        F.col("t.album").getField("#text").alias("album"), F.col("t.album.mbid").alias("album_mbid"),
        F.col("t.name").alias("track"), F.col("t.mbid").alias("track_mbid"),
        uts.alias("timestamp"), seconds_to_timestamp(strip_ws(uts).try_cast("bigint")).alias("datetime"))


# Chart kinds: source, kind label and the list inside the document.
TOP_CHARTS = [("top_tracks", "track", "$.toptracks.track"),
              ("top_artists", "artist", "$.topartists.artist"),
              ("top_albums", "album", "$.topalbums.album")]


def flatten_top_charts(payloads: DataFrame) -> DataFrame:
    """Top tracks, artists and albums to ranked names with play counts."""
    docs = usable_payloads(payloads, [s for s, _, _ in TOP_CHARTS])
    item_type = "array<struct<name:string,playcount:string,artist:struct<name:string>>>"
    items = kind = None
    for source, label, path in TOP_CHARTS:
        cond = F.col("source") == source
        items = F.when(cond, _get(path, item_type)) if items is None else items.when(cond, _get(path, item_type))
        kind = F.when(cond, F.lit(label)) if kind is None else kind.when(cond, F.lit(label))
    rows = docs.select("payload_id", "user_id", kind.alias("kind"),
                       F.posexplode(items).alias("pos", "it"))
    count_text = strip_ws("it.playcount")
    return rows.select(
        "payload_id", "user_id", "kind", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("it.name").alias("name"), F.col("it.artist.name").alias("artist"),
        F.when(count_text.rlike(r"^[+-]?[0-9]+$"), count_text.try_cast("bigint")).alias("play_count"))


def _track_fields(t: Column) -> list[Column]:
    return [t["name"].alias("track_name"),
            F.get(t["artists"], 0)["name"].alias("artist"),
            t["album"]["name"].alias("album"),
            F.get(t["album"]["images"], 0)["url"].alias("image_url"),
            t["external_urls"]["web"].alias("track_url")]


def current_or_last_track(payloads: DataFrame) -> DataFrame:
    """Per user the track now playing, else the first item of the latest
    non-empty recent-plays reply.

    The latest payload per user is chosen with ``max_by`` over (fetched_at,
    payload_id), an aggregate with a partial phase, not a window sort.
    """
    order = F.struct("fetched_at", "payload_id")
    now = (usable_payloads(payloads, ["now_playing"])
           .groupBy("user_id")
           .agg(F.max_by(_get("$.item", TRACK_TYPE), order).alias("item")))
    recent_items = _get("$.items", f"array<struct<track:{TRACK_TYPE}>>")
    recent = (usable_payloads(payloads, ["recent_plays"])
              .select("user_id", "fetched_at", "payload_id", recent_items.alias("items"))
              .filter(F.size("items") > 0)
              .groupBy("user_id")
              .agg(F.max_by(F.get("items", 0)["track"], order).alias("last")))
    both = now.join(recent, "user_id", "full")
    playing = F.col("item").isNotNull()
    track = F.when(playing, F.col("item")).otherwise(F.col("last"))
    return (both.filter(track.isNotNull())
            .select("user_id", *_track_fields(track), playing.alias("is_playing")))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields to top-level columns named by their path; arrays
    and maps stay whole."""
    from pyspark.sql.types import StructType

    cols: list[Column] = []

    def walk(dtype: StructType, path: list[str]):
        for field in dtype.fields:
            p = path + [field.name]
            if isinstance(field.dataType, StructType):
                walk(field.dataType, p)
            else:
                ref = F.col(f"`{p[0]}`")
                for name in p[1:]:
                    ref = ref.getField(name)
                cols.append(ref.alias(sep.join(p)))

    walk(df.schema, [])
    return df.select(*cols)
