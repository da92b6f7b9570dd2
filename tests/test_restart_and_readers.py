"""Loads that were stopped early, and files that readers must not lose rows of."""

import pytest
from pyspark.sql import functions as F

from daybook.functions import epoch_to_timestamp, json_value, parse_number
from daybook.functions.time import seconds_to_timestamp
from daybook.operators.documents import parse_html_table
from daybook.operators.incremental import load_above_marks, load_daily, read_daily
from daybook.sources.files import read_declared, scan_csv, union_csv_folder


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), (' [1, 2] ', True), ('"x"', True), ("null", True),
    ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] {}', False), ('1,"x":2', False),
    ('{"a":1', False), ("", False), ("text", False), (None, False),
])
def test_json_value_takes_exactly_one_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(json_value("t").isNotNull()).first()
    assert row[0] is valid


def test_far_future_epochs_keep_their_value(spark):
    df = spark.createDataFrame([("200000000000", 200_000_000_000), ("1e400", 2**62), ("NaN", None)], "t string, s long")
    rows = df.select(F.unix_micros(epoch_to_timestamp("t", 0)), F.unix_micros(seconds_to_timestamp("s"))).collect()
    assert [tuple(r) for r in rows] == [(200_000_000_000_000_000,) * 2, (None, None), (None, None)]


def test_numbers_beyond_a_double_are_null(spark):
    df = spark.createDataFrame([("1e400",), ("1e3",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, 1000.0]


def test_loads_start_over_after_a_stopped_first_write(spark, tmp_path):
    for name in ("ledger", "daily"):
        (tmp_path / name / "_temporary" / "0").mkdir(parents=True)
        (tmp_path / name / ".spark-staging-1").mkdir()
    events = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "device_id int, id int")
    run = lambda: load_above_marks(spark, events, str(tmp_path / "events"), str(tmp_path / "ledger"), "device_id", "id")
    assert run() == {"version": 0, "rows": 3} and run() == {"version": 1, "rows": 0}
    days = spark.sql("SELECT 'a' AS account, DATE'2024-01-02' AS date, 5 AS n, 1 AS payload_id")
    for mode in ("replace", "append"):
        assert load_daily(spark, days, str(tmp_path / "daily"), ["account", "date"], ["payload_id"], "account", mode=mode) == 1
    assert read_daily(spark, str(tmp_path / "daily")).count() == 2


def test_a_shard_with_other_columns_fails_the_read(spark, tmp_path):
    good = spark.range(3).selectExpr("id", "id AS ms_played")
    good.coalesce(1).write.parquet(str(tmp_path / "t"))
    good.drop("ms_played").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="ms_played"):
        read_declared(spark, str(tmp_path / "t"), good.schema)


def test_csv_keeps_quoted_line_breaks_and_skips_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("")
    want = [("1", "two\nlines")]
    assert [tuple(r) for r in union_csv_folder(spark, str(tmp_path)).collect()] == want
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / "a.csv")).collect()] == want


def test_html_table_without_end_tags_and_with_a_footer():
    page = ('<table id="t"><thead><tr><th aria-label="A">A<th aria-label="B">B<tbody><tr><td>1<td>2<tr><td>3<td>4'
            "<tfoot><tr><td>total<td>6</table>")
    assert parse_html_table(page, "t") == [(1, "A", "1"), (1, "B", "2"), (2, "A", "3"), (2, "B", "4")]
