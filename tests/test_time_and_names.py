"""Time zones, clocks, durations and name cleaning on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spawnlens.config import PACIFIC_ABBREVIATIONS, ReportConfig, local_midnight_utc
from spawnlens.functions import text
from spawnlens.functions import timefuncs as tf
from spawnlens.operators import temporal

ZONE = "America/Los_Angeles"


def test_cutover_is_pacific_midnight():
    assert ReportConfig().cutover_utc == dt.datetime(2021, 11, 5, 7, 0)
    assert local_midnight_utc(dt.date(2021, 1, 5), ZONE) == dt.datetime(2021, 1, 5, 8, 0)


def test_repeated_autumn_hour_is_labelled_by_instant(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 11, 3, 8, 30),), (dt.datetime(2024, 11, 3, 9, 30),)], "u timestamp_ntz")
    out = df.select(tf.render_instant(F.col("u"), tf.utc_to_local(F.col("u"), ZONE), PACIFIC_ABBREVIATIONS).alias("t"))
    assert [r["t"] for r in out.collect()] == ["11/03/2024 01:30:00 PDT-0700", "11/03/2024 01:30:00 PST-0800"]


def test_spring_forward(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 9, 59, 59),), (dt.datetime(2024, 3, 10, 10, 0),)], "u timestamp_ntz")
    out = df.select(tf.render_instant(F.col("u"), tf.utc_to_local(F.col("u"), ZONE), PACIFIC_ABBREVIATIONS).alias("t"))
    assert [r["t"] for r in out.collect()] == ["03/10/2024 01:59:59 PST-0800", "03/10/2024 03:00:00 PDT-0700"]


def test_epoch_decoding_ignores_session_zone(spark):
    df = spark.createDataFrame([(1700000000123,), (None,), (-1,)], "ms bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = [r[0] for r in df.select(tf.epoch_millis_to_utc(F.col("ms"))).collect()]
        local = [r[0] for r in df.select(tf.utc_to_local(tf.epoch_millis_to_utc(F.col("ms")), ZONE)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == [dt.datetime(2023, 11, 14, 22, 13, 20, 123000), None, dt.datetime(1969, 12, 31, 23, 59, 59, 999000)]
    assert local[0] == dt.datetime(2023, 11, 14, 14, 13, 20, 123000)


@pytest.mark.parametrize(
    "start,end,text_out,minutes",
    [
        ("09:00", "11:30", "0 days 02:30:00", 150),
        ("9:05", "10:00", "0 days 00:55:00", 55),
        ("15:00", "14:00", "-1 days +23:00:00", -60),
        ("0:0", "0:00", "0 days 00:00:00", 0),
        ("23:59", "0:00", "-1 days +00:01:00", -1439),
        (None, "10:00", "NaT", None),
    ],
)
def test_duration(spark, start, end, text_out, minutes):
    df = spark.createDataFrame([(start, end)], "s string, e string")
    m = tf.duration_minutes(F.col("s"), F.col("e"))
    r = df.select(tf.render_duration(m).alias("t"), m.alias("m"), tf.minutes_interval(m).alias("i")).first()
    assert (r["t"], r["m"]) == (text_out, minutes)
    assert r["i"] == (None if minutes is None else dt.timedelta(minutes=minutes))


@pytest.mark.parametrize("bad", ["24:00", "9.05", "12:60", "noon", "1:2:3", ""])
def test_bad_clock_text_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "c string")
    with pytest.raises(Exception, match="unreadable clock text"):
        df.select(tf.clock_minutes(F.col("c"))).collect()


def test_combine_date_and_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 11, 5, 2, 0), "9:05")], "u timestamp_ntz, c string")
    r = df.select(tf.combine_date_and_clock(tf.utc_to_local(F.col("u"), ZONE), F.col("c")).alias("t")).first()
    assert r["t"] == dt.datetime(2021, 11, 4, 9, 5)


def test_year_filter_is_utc_and_excludes_null(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 0, 0)), ("b", dt.datetime(2023, 12, 31, 23, 59, 59)), ("c", None),
         ("d", dt.datetime(2025, 1, 1, 3, 0))],
        "globalid string, dtmDate timestamp_ntz",
    )
    assert [r["globalid"] for r in temporal.filter_year(df, 2024).collect()] == ["a"]
    assert [r["globalid"] for r in temporal.filter_year(df, 2025).collect()] == ["d"]


def test_strip_whitespace_handles_unicode_spaces(spark):
    # Names made up for the test, padded with tab, no-break space, ideographic space and line breaks.
    values = ["\t Ana ", "　Lee\r\n", "Mary Ann", "   ", None, "​Zed"]
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [r[0] for r in df.select(text.strip_whitespace(F.col("n"))).collect()]
    assert got == ["Ana", "Lee", "Mary Ann", "", None, "​Zed"]
    twice = [r[0] for r in df.select(text.strip_whitespace(text.strip_whitespace(F.col("n")))).collect()]
    assert twice == got


def test_full_name_and_braces(spark):
    df = spark.createDataFrame([(" Kim ", "Lee"), ("Kim", None), ("", "Lee"), ("{Ann}", "O{}Neil")], "f string, l string")
    first, last = (text.strip_whitespace(F.col(c)) for c in "fl")
    full = [r[0] for r in df.select(text.full_name(first, last)).collect()]
    # Names are trimmed before braces go, so space inside braces stays.
    inside = spark.createDataFrame([("{ Ana }",)], "f string").select(text.strip_braces(text.strip_whitespace(F.col("f"))).alias("f"))
    assert inside.select(text.full_name(F.col("f"), F.lit("Lee"))).first()[0] == " Ana  Lee"
    assert full == ["Kim Lee", None, " Lee", "{Ann} O{}Neil"]
    braces = [r[0] for r in df.select(text.strip_braces(F.col("l"))).collect()]
    assert braces == ["Lee", None, "Lee", "ONeil"]
