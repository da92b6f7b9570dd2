"""Document extraction on hand-written documents, malformed ones included."""

import sqlite3

import numpy as np
import pytest

from daybook.operators import documents as D

# Hand-written pages, made up for the tests.
MATCH_PAGE = """<html><body><ul class="nav"><li>Home</li></ul>
<table id="matchlogs_all"><thead>
<tr class="over_header"><th colspan="2">Band</th></tr>
<tr><th aria-label="Date">d</th><th aria-label="Competition">c</th><th aria-label="Goals">g</th></tr>
</thead><tbody>
<tr><th><a href="/m/1">2024-01-02</a></th><td> Premier League </td><td> 1 </td></tr>
<tr class="spacer"><td></td></tr>
<tr class="thead"><th>Date</th><th>Competition</th><th>Goals</th></tr>
<tr><th>2024-01-09</th><td>FA&nbsp;Cup</td><td> </td></tr>
</tbody></table></body></html>"""

AREA_PAGE = """<html><body><div>3 places</div><ul>
<li><meta itemprop="latitude" content="1.5"><meta itemprop="longitude" content="-2.25">
<span itemprop="name">  North End </span> (16 votes, 80% agree)</li>
<li><meta itemprop="latitude" content="3.0"><meta itemprop="longitude" content="4.0">
<span itemprop="name">Low Town</span> (15 votes, 10% agree)</li>
<li><span itemprop="name">No Position</span> (99 votes)</li>
</ul><ul><li><meta itemprop="latitude" content="9"><meta itemprop="longitude" content="9">
<span itemprop="name">Second List</span> (50 votes)</li></ul></body></html>"""


def test_html_table_rows(spark):
    # Page 3 is deliberately broken markup, made up for the test.
    pages = spark.createDataFrame([(1, MATCH_PAGE), (2, "<html><body>429 Too Many</body></html>"),
                                   (3, "<table id='matchlogs_all'><tr><td>broken")],
                                  "page_id long, html string")
    got = sorted(tuple(r) for r in D.html_table_rows(pages).collect())
    assert got == [(1, 1, "Competition", "Premier League"), (1, 1, "Date", "2024-01-02"),
                   (1, 1, "Goals", "1"), (1, 2, "Competition", "FA\xa0Cup"), (1, 2, "Date", "2024-01-09"),
                   (1, 2, "Goals", "")]


def test_html_place_labels(spark):
    pages = spark.createDataFrame([(1, AREA_PAGE), (2, None)], "page_id long, html string")
    got = [tuple(r) for r in D.html_place_labels(pages).collect()]
    assert got == [(1, 1, "North End", 1.5, -2.25, 16)]


def test_boundary_features(spark):
    doc = ('{"type": "FeatureCollection", "features": ['
           '{"type": "Feature", "properties": {"name": "A"}, "geometry": {"type": "Point", "coordinates": [1, 2]}},'
           '{"type": "Feature", "properties": {}, "geometry": null}]}')
    got = D.boundary_features(spark.createDataFrame([("d", doc)], "doc_id string, text string")).collect()
    assert [(r.name, r.geometry.replace(" ", "")) for r in got] == [("A", '{"type":"Point","coordinates":[1,2]}')]


def test_route_downsample_every_50th(spark):
    pts = "".join(f'<trkpt lat="{i}" lon="{-i}"><ele>1</ele></trkpt>' for i in range(120))
    seg2 = "".join(f'<trkpt lat="{i}" lon="0"></trkpt>' for i in range(3))
    gpx = f"<gpx><trk><name>r</name><trkseg>{pts}</trkseg><trkseg>{seg2}</trkseg></trk></gpx>"
    got = D.route_downsample(spark.createDataFrame([("r", gpx)], "doc_id string, text string")).collect()
    assert [(r.segment_no, r.point_no, r.lat) for r in got] == [(0, 0, 0.0), (0, 50, 50.0), (0, 100, 100.0),
                                                               (1, 0, 0.0)]


def test_sqlite_files(spark):
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE T (A TEXT, B INTEGER)")
    con.executemany("INSERT INTO T VALUES (?, ?)", [("x", 1), (None, 2)])
    con.commit()
    small = bytes(con.serialize())
    con.executemany("INSERT INTO T VALUES (?, ?)", [("y" * 50, i) for i in range(2000)])
    con.commit()
    large = bytes(con.serialize())
    half = len(large) // 2
    damaged = large[:half] + bytes(8192) + large[half + 8192:]    # pages overwritten for the test
    files = spark.createDataFrame([("one.db", small), ("bad.db", b"nope"), ("half.db", damaged), ("none.db", None)],
                                  "path string, content binary")
    rows = D.scan_sqlite_files(files, "T", ["A", "B"]).collect()
    assert sorted((r.path, r.b, r.a) for r in rows if r.error is None) == [("one.db", "1", "x"), ("one.db", "2", None)]
    assert sorted(r.path for r in rows if r.error) == ["bad.db", "half.db", "none.db"]
    with pytest.raises(ValueError):
        D.scan_sqlite_files(files, "T; DROP", ["A"])


def test_known_value_scan(spark):
    # Settings and documents made up for the test; values are fake, not real secrets.
    settings = spark.createDataFrame([('TOKEN="abc123"',), ("EMPTY=''",), ("HOST=db.local",), ("junk",)], "line string")
    pairs = D.settings_values(settings)
    assert sorted(tuple(r) for r in pairs.collect()) == [("HOST", "db.local"), ("TOKEN", "abc123")]
    docs = spark.createDataFrame([(1, "nothing here\nkey=abc123 end\nhost db.local and abc123"),
                                  (2, "")], "doc_id long, text string")
    got = sorted(tuple(r) for r in D.known_value_scan(docs, pairs).collect())
    assert got == [(1, 1, "TOKEN"), (1, 2, "HOST"), (1, 2, "TOKEN")]
    chunked = sorted(tuple(r) for r in D.known_value_scan(docs, pairs, max_values=1).collect())
    assert chunked == got


def test_exif_parser_handles_missing_and_bad_files():
    assert D._exif_gps(b"") is None
    assert D._exif_gps(b"\xff\xd8\xff\xd9") is None
    assert D._exif_gps(b"not a jpeg") is None


def _jpeg(lat_ref, lat, lon_ref, lon):
    """A minimal JPEG with an EXIF GPS directory (big-endian TIFF), built by hand."""
    import struct
    tiff = b"MM\x00*" + struct.pack(">I", 8)
    tiff += struct.pack(">H", 1) + struct.pack(">HHII", 0x8825, 4, 1, 26) + struct.pack(">I", 0)
    tiff += struct.pack(">H", 4)
    tiff += struct.pack(">HHI", 1, 2, 2) + lat_ref.encode() + b"\x00\x00\x00"
    tiff += struct.pack(">HHII", 2, 5, 3, 80)
    tiff += struct.pack(">HHI", 3, 2, 2) + lon_ref.encode() + b"\x00\x00\x00"
    tiff += struct.pack(">HHII", 4, 5, 3, 104)
    tiff += struct.pack(">I", 0)
    for d, m, s in (lat, lon):
        tiff += struct.pack(">6I", d, 1, m, 1, s, 100)
    app1 = b"Exif\x00\x00" + tiff
    return b"\xff\xd8\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1 + b"\xff\xd9"


def test_photo_locations(spark):
    files = spark.createDataFrame([("a.jpg", bytearray(_jpeg("S", (10, 30, 0), "W", (1, 0, 3600)))),
                                   ("b.jpg", bytearray(b"\xff\xd8\xff\xd9"))], "path string, content binary")
    got = sorted(tuple(r) for r in D.photo_locations(files).collect())
    assert got[0][0] == "a.jpg" and np.isclose(got[0][1], -10.5) and np.isclose(got[0][2], -1.01)
    assert got[1] == ("b.jpg", None, None)


def test_known_value_scan_regex_mode(spark):
    # Made-up settings and text for the test.
    settings = spark.createDataFrame([('ID="ab[0-9]+"',), ('BAD="("',)], "line string")
    pairs = D.settings_values(settings)
    docs = spark.createDataFrame([(1, "x ab12 y\nab only\n(")], "doc_id long, text string")
    assert sorted(tuple(r) for r in D.known_value_scan(docs, pairs, regex=True).collect()) == [(1, 0, "ID")]
    assert sorted(tuple(r) for r in D.known_value_scan(docs, pairs).collect()) == [(1, 2, "BAD")]


def test_geojson_files_read_whole(spark, scratch):
    import json as _json
    import os
    folder = os.path.join(scratch, "geo")
    os.makedirs(folder)
    for i in range(2):
        doc = {"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"name": f"area {i}"},
             "geometry": {"type": "Point", "coordinates": [i, i]}}]}
        with open(os.path.join(folder, f"b{i}.geojson"), "w") as f:
            f.write(_json.dumps(doc, indent=2))          # multi-line files
    docs = D.read_geojson_files(spark, f"{folder}/*.geojson")
    got = sorted(r.name for r in D.boundary_features(docs).collect())
    assert got == ["area 0", "area 1"]
