"""Documents to rows: HTML tables and lists, GeoJSON, GPX routes, photo
location tags and settings files.

HTML and EXIF have no Spark reader, so those parsers run in Arrow batches
through ``mapInPandas``, one document at a time; a document that fails to
parse yields no rows instead of failing the task. Everything after the
parse (casts, filters, regexes) is native.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from daybook.shipping import ship_by_value

ship_by_value(__name__)

# HTML tables -------------------------------------------------------------------


class _TableParser(HTMLParser):
    """Header labels and body cells of the table with a given id."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.depth = 0            # nesting depth of tables inside the wanted one
        self.section = None       # 'thead', 'tbody' or 'tfoot'
        self.headers: list[str] | None = None
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._row_is_header_band = False
        self._cell: list[str] | None = None
        self._labels: list[str] | None = None
        self.found = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif a.get("id") == self.table_id and not self.found:
                self.depth = 1
                self.found = True
            return
        if self.depth != 1:
            return
        # End tags of cells, rows and sections may be left out.
        if tag in ("thead", "tbody", "tfoot"):
            self._end_row()
            self.section = tag
        elif tag == "tr":
            self._end_row()
            classless = "class" not in a
            if self.section == "thead":
                self._labels = [] if (classless and self.headers is None) else None
            elif self.section == "tbody" or self.section is None:
                self._row = [] if classless else None
        elif tag in ("th", "td"):
            self._end_cell()
            if self._labels is not None and tag == "th":
                self._labels.append(a.get("aria-label") or "")
            if self._row is not None:
                self._cell = []

    def _end_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _end_row(self):
        self._end_cell()
        if self._labels is not None:
            self.headers = self._labels
            self._labels = None
        if self._row is not None:
            self.rows.append(self._row)
            self._row = None

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            if self.depth == 1:
                self._end_row()
            self.depth -= 1
            return
        if self.depth != 1:
            return
        if tag in ("th", "td"):
            self._end_cell()
        elif tag == "tr":
            self._end_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._end_row()
            self.section = None

    def handle_data(self, data):
        if self.depth == 1 and self._cell is not None:
            self._cell.append(data)


def parse_html_table(html: str, table_id: str) -> list[tuple[int, str, str]]:
    """(row_no, column, value) of one page's table; empty when absent."""
    p = _TableParser(table_id)
    p.feed(html)
    p.close()
    if not p.found or not p.headers:
        return []
    out = []
    for n, cells in enumerate(p.rows, start=1):
        for label, value in zip(p.headers, cells):
            out.append((n, label, value))
    return out


HTML_TABLE_SCHEMA = "page_id bigint, row_no int, column string, value string"


def html_table_rows(pages: DataFrame, table_id: str = "matchlogs_all",
                    id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Cells of the table with ``table_id`` in every page, paired with the
    header labels (``aria-label`` of the first class-less header row)."""
    def parse(batches):
        for pdf in batches:
            out = []
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                try:
                    rows = parse_html_table(html or "", table_id)
                except Exception:
                    rows = []
                out.extend((pid, r, c, v) for r, c, v in rows)
            yield pd.DataFrame(out, columns=["page_id", "row_no", "column", "value"])

    return pages.select(id_col, html_col).mapInPandas(parse, HTML_TABLE_SCHEMA)


# HTML lists ---------------------------------------------------------------------------


class _ListParser(HTMLParser):
    """Items of the first ``ul`` inside ``body``: itemprop values and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_body = False
        self.state = "before"      # before -> inside -> done
        self.ul_depth = 0
        self.items: list[dict] = []
        self._item: dict | None = None
        self._span_name = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "body":
            self.in_body = True
        if not self.in_body or self.state == "done":
            return
        if tag == "ul":
            if self.state == "before":
                self.state = "inside"
                self.ul_depth = 1
            else:
                self.ul_depth += 1
            return
        if self.state != "inside":
            return
        if tag == "li" and self.ul_depth == 1:
            self._item = {"name": None, "latitude": None, "longitude": None, "text": []}
        elif self._item is not None:
            prop = a.get("itemprop")
            if tag == "meta" and prop in ("latitude", "longitude"):
                self._item[prop] = a.get("content")
            elif tag == "span" and prop == "name":
                self._span_name = True
                self._item["name"] = ""

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "ul":
            self.ul_depth -= 1
            if self.ul_depth == 0:
                self.state = "done"
        elif tag == "li" and self._item is not None and self.ul_depth == 1:
            self._item["text"] = "".join(self._item["text"])
            self.items.append(self._item)
            self._item = None
        elif tag == "span":
            self._span_name = False

    def handle_data(self, data):
        if self._item is not None:
            self._item["text"].append(data)
            if self._span_name:
                self._item["name"] += data


def parse_html_list(html: str) -> list[dict]:
    p = _ListParser()
    p.feed(html)
    p.close()
    if p._item is not None:       # unclosed last item
        p._item["text"] = "".join(p._item["text"])
        p.items.append(p._item)
    return p.items


HTML_LIST_SCHEMA = ("page_id bigint, item_no int, name string, latitude string, longitude string, "
                    "text string")


def html_list_items(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Raw fields of every item of the body's first list, one row per item."""
    def parse(batches):
        for pdf in batches:
            out = []
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                try:
                    items = parse_html_list(html or "")
                except Exception:
                    items = []
                for n, it in enumerate(items, start=1):
                    out.append((pid, n, it["name"], it["latitude"], it["longitude"], it["text"]))
            yield pd.DataFrame(out, columns=["page_id", "item_no", "name", "latitude", "longitude", "text"])

    return pages.select(id_col, html_col).mapInPandas(parse, HTML_LIST_SCHEMA)


def html_place_labels(pages: DataFrame, votes_above: int = 15) -> DataFrame:
    """Named places with coordinates and the vote count written after the
    first ``(`` of each list item; items lacking a field give no row."""
    items = html_list_items(pages)
    has_paren = F.instr(F.col("text"), "(") > 0
    votes_text = F.regexp_extract(F.expr("substr(text, instr(text, '(') + 1)"), r"^\s*([0-9]+)", 1)
    rows = items.select(
        "page_id", "item_no",
        F.regexp_replace("name", r"^\s+|\s+$", "").alias("name"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.when(has_paren & (votes_text != ""), votes_text.try_cast("bigint")).alias("votes"))
    return rows.dropna(subset=["name", "latitude", "longitude", "votes"]) \
        .filter(F.col("votes") > votes_above)


# GeoJSON ------------------------------------------------------------------------

GEOJSON_SCHEMA = ("struct<type:string,features:array<struct<type:string,"
                  "properties:map<string,string>,geometry:string>>>")


def boundary_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """GeoJSON feature collections to one row per named feature, the geometry
    kept as JSON text."""
    parsed = docs.select(id_col, F.from_json(text_col, GEOJSON_SCHEMA).alias("g"))
    feats = parsed.select(id_col, F.posexplode("g.features").alias("pos", "f"))
    return (feats.select(id_col, F.col("pos").cast("int").alias("feature_no"),
                         F.col("f.properties").getItem("name").alias("name"),
                         F.col("f.geometry").alias("geometry"))
            .filter(F.col("name").isNotNull()))


def read_geojson_files(spark, glob: str) -> DataFrame:
    """GeoJSON files as (doc_id, text) rows, one whole file per row."""
    return (spark.read.text(glob, wholetext=True)
            .select(F.input_file_name().alias("doc_id"), F.col("value").alias("text")))


# GPX routes -----------------------------------------------------------------------

GPX_SCHEMA = ("trk array<struct<name:string,trkseg:array<struct<trkpt:array<struct<"
              "_lat:double,_lon:double,ele:double,time:string>>>>>>")


def route_downsample(docs: DataFrame, step: int = 50, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every ``step``-th point of each track segment, starting with the first,
    in order: (doc_id, track_no, segment_no, point_no, lat, lon)."""
    g = docs.select(id_col, F.from_xml(text_col, GPX_SCHEMA).alias("gpx"))
    trk = g.select(id_col, F.posexplode("gpx.trk").alias("track_no", "t"))
    seg = trk.select(id_col, "track_no", F.posexplode("t.trkseg").alias("segment_no", "s"))
    pts = seg.select(id_col, "track_no", "segment_no", F.posexplode("s.trkpt").alias("point_no", "p"))
    return (pts.filter(F.col("point_no") % step == 0)
            .select(id_col, "track_no", "segment_no", "point_no",
                    F.col("p._lat").alias("lat"), F.col("p._lon").alias("lon")))


# Photo location tags ------------------------------------------------------------------


def _exif_gps(data: bytes):
    """(lat_ref, (d, m, s), lon_ref, (d, m, s)) from a JPEG's EXIF GPS directory, or None."""
    import struct

    if not data or data[:2] != b"\xff\xd8":
        return None
    i = 2
    while i + 4 <= len(data):
        if data[i] != 0xFF:
            return None
        marker = data[i + 1]
        if marker in (0xD9, 0xDA):
            return None
        length = struct.unpack(">H", data[i + 2:i + 4])[0]
        seg = data[i + 4:i + 2 + length]
        if marker == 0xE1 and seg[:6] == b"Exif\x00\x00":
            return _tiff_gps(seg[6:])
        i += 2 + length
    return None


def _tiff_gps(t: bytes):
    import struct

    order = "<" if t[:2] == b"II" else ">"

    def u16(o):
        return struct.unpack(order + "H", t[o:o + 2])[0]

    def u32(o):
        return struct.unpack(order + "I", t[o:o + 4])[0]

    def entries(ifd):
        n = u16(ifd)
        for k in range(n):
            e = ifd + 2 + 12 * k
            yield u16(e), u16(e + 2), u32(e + 4), e + 8

    gps_ifd = None
    for tag, _typ, _cnt, val in entries(u32(4)):
        if tag == 0x8825:
            gps_ifd = u32(val)
    if gps_ifd is None:
        return None
    found = {}
    for tag, typ, cnt, val in entries(gps_ifd):
        if tag in (1, 3) and typ == 2:
            raw = t[val:val + cnt] if cnt <= 4 else t[u32(val):u32(val) + cnt]
            found[tag] = raw.split(b"\x00")[0].decode("ascii", "replace")
        elif tag in (2, 4) and typ == 5 and cnt == 3:
            off = u32(val)
            found[tag] = tuple(u32(off + 8 * k) / u32(off + 8 * k + 4) for k in range(3))
    if not all(k in found for k in (1, 2, 3, 4)):
        return None
    return found[1], found[2], found[3], found[4]


PHOTO_TAG_SCHEMA = ("path string, lat_ref string, lat_d double, lat_m double, lat_s double, "
                    "lon_ref string, lon_d double, lon_m double, lon_s double")


def photo_gps_tags(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """GPS tags 1 to 4 of each photo; nulls when the photo has none.

    Photos reach Python in batches of ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB unless
    set), so a worker's memory follows the largest photo, not the number of rows in a batch.
    """
    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf[path_col], pdf[content_col]):
                try:
                    gps = _exif_gps(bytes(content) if content is not None else b"")
                except Exception:
                    gps = None
                if gps:
                    (lr, (ld, lm, ls), gr, (gd, gm, gs)) = gps
                    out.append((path, lr, ld, lm, ls, gr, gd, gm, gs))
                else:
                    out.append((path,) + (None,) * 8)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PHOTO_TAG_SCHEMA.split(", ")])

    return files.select(path_col, content_col).mapInPandas(parse, PHOTO_TAG_SCHEMA)


def photo_locations(files: DataFrame) -> DataFrame:
    """Signed decimal latitude and longitude of each photo, null when absent."""
    from daybook.functions import dms_to_degrees
    tags = photo_gps_tags(files)
    return tags.select("path",
                       dms_to_degrees("lat_d", "lat_m", "lat_s", "lat_ref").alias("latitude"),
                       dms_to_degrees("lon_d", "lon_m", "lon_s", "lon_ref").alias("longitude"))


# SQLite device stores ------------------------------------------------------------------------


def scan_sqlite_files(files: DataFrame, table: str, columns: list[str],
                      path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One table of many SQLite database files, every column read as text.

    Each file is opened from its bytes in memory (no local copy), so a file
    must fit in one task. A damaged file gives none of its rows but a single
    one with the reason in ``error``.
    """
    import re as _re
    if not _re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table) or not all(
            _re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", c) for c in columns):
        raise ValueError("table and column names must be plain identifiers")
    names = [c.lower() for c in columns]
    schema = ", ".join(["path string"] + [f"{n} string" for n in names] + ["error string"])
    select = ", ".join(f"CAST({c} AS TEXT)" for c in columns)

    def read(batches):
        import sqlite3
        for pdf in batches:
            for path, content in zip(pdf[path_col], pdf[content_col]):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(bytes(content))
                    [state] = con.execute("PRAGMA quick_check(1)").fetchone()
                    if state != "ok":
                        raise sqlite3.DatabaseError(state)
                    rows = [(path, *row, None) for row in con.execute(f"SELECT {select} FROM {table}")]
                except (sqlite3.Error, TypeError) as error:  # a null content has no bytes
                    rows = [(path, *[None] * len(names), str(error))]
                finally:
                    con.close()
                yield pd.DataFrame(rows, columns=["path", *names, "error"])

    return files.select(path_col, content_col).mapInPandas(read, schema)


# Settings values found in text -------------------------------------------------------------------


def settings_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``NAME=value`` lines to (name, value): the text after the first ``=``,
    with surrounding quotes removed; empty values are skipped."""
    name = F.regexp_replace(F.split_part(F.col(line_col), F.lit("="), F.lit(1)), r"^\s+|\s+$", "")
    raw = F.regexp_extract(F.col(line_col), r"^[^=]*=(.*)$", 1)
    value = F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), r"""^(["'])(.*)\1$""", "$2")
    return (lines.filter(F.col(line_col).contains("="))
            .select(name.alias("name"), value.alias("value"))
            .filter(F.col("value") != ""))


def known_value_scan(docs: DataFrame, settings: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", max_values: int = 200_000, regex: bool = False) -> DataFrame:
    """Lines of the documents that contain any setting value, literally.

    Every document is split into lines natively; the values are matched with
    one Aho-Corasick automaton per task. The value list is collected only
    after its size is checked; a longer list is scanned in chunks of
    ``max_values`` whose matches are unioned. Output names the setting, never
    its value: (doc_id, line_no, name). With ``regex=True`` each value is a
    regular expression searched in the line instead (invalid ones are skipped).
    """
    n = settings.count()
    pairs = settings.select("name", "value").orderBy("name", "value")
    chunks = max(1, -(-n // max_values))
    lines = docs.select(id_col, F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    out = None
    for c in range(chunks):
        part = pairs.offset(c * max_values).limit(max_values).collect() if chunks > 1 else pairs.collect()
        values = [(r["name"], r["value"]) for r in part]
        found = _scan_lines(lines, values, id_col, regex)
        out = found if out is None else out.unionByName(found)
    return out.distinct()


def _scan_lines(lines: DataFrame, values: list[tuple[str, str]], id_col: str, regex: bool = False) -> DataFrame:
    spark = lines.sparkSession
    shared = spark.sparkContext.broadcast(values)
    schema = f"{id_col} {dict(lines.dtypes)[id_col]}, line_no int, name string"

    def scan_patterns(batches):
        import re
        patterns = []
        for name, value in shared.value:
            try:
                patterns.append((name, re.compile(value)))
            except re.error:
                continue
        for pdf in batches:
            out = []
            for doc, no, line in zip(pdf[id_col], pdf["line_no"], pdf["line"]):
                if line:
                    names = {name for name, p in patterns if p.search(line)}
                    out.extend((doc, no, nm) for nm in names)
            yield pd.DataFrame(out, columns=[id_col, "line_no", "name"])

    def scan(batches):
        import ahocorasick
        auto = ahocorasick.Automaton()
        by_value: dict[str, set] = {}
        for name, value in shared.value:
            by_value.setdefault(value, set()).add(name)
        for value in by_value:
            auto.add_word(value, value)
        if by_value:
            auto.make_automaton()
        for pdf in batches:
            out = []
            if by_value:
                for doc, no, line in zip(pdf[id_col], pdf["line_no"], pdf["line"]):
                    if not line:
                        continue
                    names = set()
                    for _, value in auto.iter(line):
                        names |= by_value[value]
                    out.extend((doc, no, nm) for nm in names)
            yield pd.DataFrame(out, columns=[id_col, "line_no", "name"])

    return lines.mapInPandas(scan_patterns if regex else scan, schema)
