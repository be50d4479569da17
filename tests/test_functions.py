"""Column functions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.dates import parse_date_multi
from contrail.functions.times import floor_to_hour, hour_bucket, parse_event_time
from contrail.functions.weather import daily_condition, delay_category, is_weather_delay


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_event_time_parsing_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _values(spark, [("2024-03-10t02:30:00.000",), ("2024-03-10T02:30:00.000",), ("2024-03-10",),
                              ("junk",), (None,), ("",), ("TBD",), ("0000-00-00t00:00:00.000",),
                              ("2024-02-30t10:00:00.000",), ("2024-01-05t09:30:00",)],
                      "s string", parse_event_time("s"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[:2] == [dt.datetime(2024, 3, 10, 2, 30)] * 2
    assert got[2:] == [None] * 8


def test_hour_helpers_stay_zoneless(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 45),)], "t timestamp_ntz")
    row = df.select(floor_to_hour("t").alias("h"), hour_bucket("t").alias("b")).first()
    assert row.h == dt.datetime(2024, 3, 10, 2, 0)
    assert row.b == "2024-03-10 02:00"


def test_delay_categories(spark):
    got = _values(spark, [(None,), (14,), (15,), (44,), (45,), (119,), (120,), (-5,)], "m int", delay_category("m"))
    assert got == ["none", "none", "minor", "minor", "moderate", "moderate", "severe", "none"]


def test_weather_delay_needs_delay_and_adverse_weather(spark):
    rows = [(20, "fog"), (14, "storm"), (None, "rain"), (30, "clear"), (30, "unknown"), (15, "wind")]
    got = _values(spark, rows, "m int, c string", is_weather_delay("m", "c"))
    assert got == [True, False, False, False, False, True]


def test_daily_condition_treats_nan_as_missing(spark):
    nan = float("nan")
    rows = [(None, None), (nan, None), (12.0, 35.0), (12.0, nan), (2.5, 10.0), (nan, 30.0), (0.0, 0.0), (1.0, None)]
    got = _values(spark, rows, "p double, w double", daily_condition("p", "w"))
    assert got == ["unknown", "unknown", "storm", "rain", "rain", "wind", "clear", "clear"]


def test_multi_format_dates(spark):
    rows = [("2024-01-05",), ("02/06/2024",), ("1-5-2024",), ("2024/2/6",), ("2024-1-5",), ("2/30/2024",),
            (" 2024-01-05",), ("",), (None,), ("13/01/2024",), ("24-01-05",)]
    got = _values(spark, rows, "s string", parse_date_multi("s"))
    d = dt.date
    assert got == [d(2024, 1, 5), d(2024, 2, 6), d(2024, 1, 5), d(2024, 2, 6), d(2024, 1, 5), None, None, None,
                   None, None, None]


def test_expressions_stay_inside_spark(spark):
    df = spark.createDataFrame([("2024-01-05t09:30:00.000", 20)], "s string, m int")
    plan = df.select(parse_event_time("s"), delay_category("m"), F.col("m"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_calendar_hours_between_two_times(spark):
    from contrail.operators.weather import calendar_hours

    rows = calendar_hours(spark, "2024-03-09 22:30:00", "2024-03-10 03:10:00").collect()
    assert [r.hour for r in rows] == [22, 23, 0, 1, 2, 3]
    assert rows[2].weekday == 7 and rows[2].quarter == 1 and rows[0].hour_start == dt.datetime(2024, 3, 9, 22)
