"""Column expressions on small hand-built rows, odd values included."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from daybook.functions import (
    clean_tags, dms_to_degrees, epoch_to_timestamp, image_base64, json_value, number_text_problem,
    parse_mdy_date, parse_number, utc_date, week_ending_monday,
)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_dms_to_degrees(spark):
    df = spark.createDataFrame([(10.0, 30.0, 0.0, "W"), (10.0, 30.0, 0.0, " n "), (1.0, 0.0, 36.0, "S")],
                               "d double, m double, s double, r string")
    got = [r[0] for r in df.select(dms_to_degrees("d", "m", "s", "r")).collect()]
    assert got == [-10.5, 10.5, -1.01]


def test_clean_tags_keeps_repeats_and_sorts(spark):
    assert one(spark, clean_tags("x"), "['food', 'cafe', 'bar', 'bar']") == ["bar", "bar", "cafe"]
    assert one(spark, clean_tags("x"), "[]") == []
    assert one(spark, clean_tags("x"), "['establishment', 'point_of_interest']") == []


def test_image_base64_is_unbroken(spark):
    data = bytes(range(99))
    text = one(spark, image_base64("x"), bytearray(data), "x binary")
    assert len(text) == 132 and "\n" not in text and base64.b64decode(text) == data
    uri = one(spark, image_base64("x", "image/png"), bytearray(data), "x binary")
    assert uri.startswith("data:image/png;base64,") and uri.endswith(text)


def test_epoch_to_timestamp_keeps_fractions_and_rejects_junk(spark):
    assert one(spark, epoch_to_timestamp("x"), "0.25") == dt.datetime(2001, 1, 1, 0, 0, 0, 250000)
    for junk in [None, "", "   ", "NaN", "inf", "abc"]:
        assert one(spark, epoch_to_timestamp("x"), junk) is None
    assert one(spark, epoch_to_timestamp("x", 0), " 86400 ") == dt.datetime(1970, 1, 2)


def test_parse_mdy_date_is_lenient_on_padding_only(spark):
    assert one(spark, parse_mdy_date("x"), "1/5/2024") == dt.date(2024, 1, 5)
    assert one(spark, parse_mdy_date("x"), "01/05/2024") == dt.date(2024, 1, 5)
    for bad in ["2024-01-05", "13/1/2024", "2/30/2024", "", None, "1/5/24"]:
        assert one(spark, parse_mdy_date("x"), bad) is None


def test_number_text(spark):
    cases = {None: "null", "": "empty", "  ": "empty", "--": "not_numeric", "NaN": "not_numeric",
             " 12": None, "7.5\t": None, "1e3": None, "inf": "not_numeric"}
    for text, reason in cases.items():
        assert one(spark, number_text_problem("x"), text) == reason, text
    assert one(spark, parse_number("x"), " 72.5") == 72.5
    assert one(spark, parse_number("x"), "--") is None


def test_json_value_rejects_truncated_and_trailing_text(spark):
    # Deliberately broken JSON, made up for the test.
    assert one(spark, json_value("x").isNotNull(), '{"app": "Code"}')
    assert not one(spark, json_value("x").isNotNull(), '{"app": "Co')
    assert not one(spark, json_value("x").isNotNull(), '{"app": "Code"} junk')


def test_week_ending_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (dt.date(2024, 1, 16),), (dt.date(2024, 1, 14),)], "d date")
    got = [r[0] for r in df.select(week_ending_monday("d")).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 22), dt.date(2024, 1, 15)]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        ts = dt.datetime(2024, 3, 1, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_out_of_range_epochs_give_null_not_errors(spark):
    from daybook.functions import seconds_to_timestamp
    for text in ["1e28", "-5e20", "99999999999999999999"]:
        assert one(spark, epoch_to_timestamp("x"), text) is None
    df = spark.createDataFrame([(10 ** 15,), (86400,)], "s long")
    got = [r[0] for r in df.select(seconds_to_timestamp("s")).collect()]
    assert got == [None, dt.datetime(1970, 1, 2)]
