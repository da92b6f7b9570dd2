"""Payload flatteners on made-up documents with odd shapes."""

import datetime as dt
import json

from daybook.operators import payloads as P

UTC = dt.timezone.utc
SCHEMA = ("payload_id long, source string, user_id long, account string, fetched_at timestamp, "
          "http_status long, body string")


def _frame(spark, rows):
    return spark.createDataFrame(
        [(pid, src, uid, "acct", dt.datetime(2024, 1, 1, h, tzinfo=UTC), status,
          body if body is None or isinstance(body, str) else json.dumps(body))
         for pid, src, uid, h, status, body in rows], SCHEMA)


def _track(name, artist="A", image=True):
    return {"name": name, "artists": [{"name": artist}, {"name": "B"}],
            "album": {"name": "Al", "images": [{"url": f"img/{name}"}] if image else []},
            "external_urls": {"web": f"web/{name}"}}


def test_scrobbles_drop_now_playing_and_cap_pages(spark):
    def page(n, names):
        tracks = [{"name": "Now", "artist": {"#text": "A", "mbid": ""}, "album": {"#text": "L", "mbid": ""},
                   "@attr": {"nowplaying": "true"}}]
        tracks += [{"name": t, "mbid": "", "artist": {"#text": "A", "mbid": "m"}, "album": {"#text": "L", "mbid": ""},
                    "date": {"uts": str(1700000000 + i)}} for i, t in enumerate(names)]
        return {"recenttracks": {"@attr": {"page": str(n)}, "track": tracks}}
    df = _frame(spark, [(1, "scrobble_page", 7, 1, 200, page(1, ["x", "y"])),
                        (2, "scrobble_page", 7, 2, 200, page(2, ["z"]))])
    got = sorted((r.payload_id, r.pos, r.track) for r in P.flatten_scrobbles(df).collect())
    assert got == [(1, 1, "x"), (1, 2, "y"), (2, 1, "z")]
    capped = sorted(r.track for r in P.flatten_scrobbles(df, max_pages=1).collect())
    assert capped == ["x", "y"]


def test_top_charts_play_counts(spark):
    body = {"topartists": {"artist": [{"name": "A", "playcount": " 12 "}, {"name": "B", "playcount": "7.5"},
                                      {"name": "C", "playcount": "many"}]}}
    got = [(r.rank, r.name, r.artist, r.play_count) for r in
           P.flatten_top_charts(_frame(spark, [(1, "top_artists", 7, 1, 200, body)])).orderBy("rank").collect()]
    assert got == [(1, "A", None, 12), (2, "B", None, None), (3, "C", None, None)]


def test_current_or_last_track_falls_back_to_latest_recent_play(spark):
    rows = [(1, "now_playing", 7, 1, 200, {"item": _track("old")}),
            (2, "now_playing", 7, 2, 200, {}),                          # latest: nothing playing
            (3, "recent_plays", 7, 1, 200, {"items": [{"track": _track("r1", image=False)}]}),
            (4, "recent_plays", 7, 3, 200, {"items": []}),              # latest but empty
            (5, "now_playing", 8, 1, 200, {"item": _track("live")}),
            (6, "recent_plays", 9, 1, 503, None),
            (7, "now_playing", 9, 5, 200, '{"item": {"name": "tru')]    # deliberately truncated
    got = sorted(tuple(r) for r in P.current_or_last_track(_frame(spark, rows)).collect())
    assert got == [(7, "r1", "A", "Al", None, "web/r1", False),
                   (8, "live", "A", "Al", "img/live", "web/live", True)]


def test_saved_tracks_keep_artist_order_and_missing_fields(spark):
    body = {"items": [
        {"added_at": "2023-06-10T06:38:08Z",
         "track": {"name": "S", "uri": "u1", "explicit": True, "popularity": 5,
                   "album": {"name": "Al", "release_date": "1999"},
                   "artists": [{"name": "Z"}, {"name": "A"}, {"name": "Z"}]}},
        {"added_at": "2023-06-11T00:00:00Z", "track": {"name": "T", "uri": "u2"}}]}
    got = [tuple(r) for r in P.flatten_saved_tracks(_frame(spark, [(1, "saved_tracks_page", 7, 1, 200, body)]))
           .orderBy("pos").collect()]
    assert got[0] == (1, 7, dt.datetime(2023, 6, 10, 6, 38, 8), True, "S", "u1", 5, "Al", "1999", ["Z", "A", "Z"], 0)
    assert got[1] == (1, 7, dt.datetime(2023, 6, 11), None, "T", "u2", None, None, None, None, 1)


def test_traffic_uses_first_account_only(spark):
    day = {"dimensions": {"date": "2024-01-02"}, "uniq": {"uniques": 3}, "sum": {"requests": 10, "bytes": 5}}
    other = {"dimensions": {"date": "2024-01-03"}, "sum": {"requests": 99}}
    body = {"data": {"viewer": {"accounts": [{"httpRequests1dGroups": [day]}, {"httpRequests1dGroups": [other]}]}}}
    none = {"data": {"viewer": {"accounts": []}}}
    df = _frame(spark, [(1, "traffic_daily", 7, 1, 200, body), (2, "traffic_daily", 7, 2, 200, none)])
    got = [(r.payload_id, r.date, r.requests, r.bytes, r.uniques, r.threats) for r in P.flatten_traffic(df).collect()]
    assert got == [(1, dt.date(2024, 1, 2), 10, 5, 3, None)]
