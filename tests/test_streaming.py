"""Streams stopped and restarted over files landing in two waves end with the batch result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from contrail.plans.conformance import conformed_events
from contrail.plans.enrichment import load_weather_hourly
from contrail.streaming.conformance import run_flight_conformance
from contrail.streaming.weather import run_weather_hourly


def _land(df, folder, wave, files):
    df.repartition(files).write.mode("overwrite").parquet(os.path.join(folder, f"wave={wave}"))


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_flight_conformance_restart_with_late_files(spark, sf0001, scratch):
    records = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    requests = spark.read.parquet(f"{sf0001}/request_log.parquet")
    late = requests.where(F.col("requested_at") >= F.lit("2024-06-01").cast("timestamp_ntz")).select("request_id")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(records.join(late, "request_id", "left_anti"), landing, 1, 3)
    first = run_flight_conformance(spark, landing, requests, out, files_per_batch=1)
    assert first.count() > 0
    _land(records.join(late, "request_id", "left_semi"), landing, 2, 3)
    final = run_flight_conformance(spark, landing, requests, out, files_per_batch=2)
    expected = conformed_events(records, requests).select(*final.columns)
    assert _same(final, expected)
    again = run_flight_conformance(spark, landing, requests, out)
    assert _same(again, expected)


def test_weather_hourly_restart_with_corrections(spark, sf0001, scratch):
    obs = spark.read.parquet(f"{sf0001}/weather_hourly.parquet")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    cut = F.lit("2024-05-01").cast("timestamp_ntz")
    _land(obs.where(F.col("ingested_at") >= cut), landing, 1, 2)
    run_weather_hourly(spark, landing, out, files_per_batch=1)
    _land(obs.where(F.col("ingested_at") < cut), landing, 2, 2)
    final = run_weather_hourly(spark, landing, out, files_per_batch=1)
    assert _same(final, load_weather_hourly(spark, sf0001))


def test_response_validation_restart_counts_each_response_once(spark, sf0001, scratch):
    from contrail.operators.responses import classify_records
    from contrail.streaming.responses import read_checked, run_response_validation

    responses = spark.read.parquet(f"{sf0001}/flight_responses.parquet")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    cut = F.lit("2024-06-01").cast("timestamp_ntz")
    _land(responses.where(F.col("fetched_at") < cut), landing, 1, 2)
    run_response_validation(spark, landing, out, files_per_batch=1)
    _land(responses.where(F.col("fetched_at") >= cut), landing, 2, 2)
    run_response_validation(spark, landing, out, files_per_batch=1)
    valid = run_response_validation(spark, landing, out)
    expected_valid, expected_rejected = classify_records(responses)
    assert _same(valid, expected_valid)
    assert _same(read_checked(spark, os.path.join(out, "checked"), False), expected_rejected)


def test_weather_delay_alerts_stream_matches_batch(spark, sf001, scratch):
    from contrail.plans.enrichment import weather_delay_alerts
    from contrail.streaming.alerts import run_weather_delay_alerts

    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    requests = spark.read.parquet(f"{sf001}/request_log.parquet")
    observations = spark.read.parquet(f"{sf001}/weather_hourly.parquet")
    flights, weather = os.path.join(scratch, "flights"), os.path.join(scratch, "weather")
    out = os.path.join(scratch, "out")
    cut = F.lit("2024-05-01").cast("timestamp_ntz")
    late = requests.where(F.col("requested_at") >= cut).select("request_id")
    _land(records.join(late, "request_id", "left_anti"), flights, 1, 2)
    _land(observations.where(F.col("ingested_at") < cut), weather, 1, 2)
    run_weather_delay_alerts(spark, flights, weather, out, files_per_batch=1)
    _land(records.join(late, "request_id", "left_semi"), flights, 2, 2)
    _land(observations.where(F.col("ingested_at") >= cut), weather, 2, 2)
    final = run_weather_delay_alerts(spark, flights, weather, out, files_per_batch=1)
    expected = weather_delay_alerts(spark, sf001)
    assert final.count() > 0
    assert _same(final.select(*expected.columns), expected)


def test_alerts_are_withdrawn_and_a_replayed_batch_counts_once(spark, scratch):
    """Flights and observations made up for the test: three late departures in a storm that turns out to be none."""
    from contrail.streaming.alerts import (HOURS_SCHEMA, PARTITION_COLUMNS, AlertPaths, alerts_of_days, read_alerts,
                                           reduce_hours)
    from contrail.sources.sinks import write_partitioned
    from contrail.streaming.merge import merge_into_partitions

    paths, hour, day = AlertPaths(os.path.join(scratch, "alerts")), dt.datetime(2024, 3, 1, 9), dt.date(2024, 3, 1)

    def load(epoch: int, *rows) -> list[tuple]:
        batch = spark.createDataFrame([(hour, delayed, seen, "osl", day) for delayed, seen in rows], HOURS_SCHEMA)
        hours = merge_into_partitions(batch, paths.hours, PARTITION_COLUMNS, reduce_hours, HOURS_SCHEMA, epoch)
        write_partitioned(alerts_of_days(hours), paths.alerts, PARTITION_COLUMNS)
        return [tuple(row) for row in read_alerts(spark, paths).collect()]

    storm, clear = [(hour, hour + dt.timedelta(hours=late), late, sky) for late, sky in ((1, "storm"), (2, "clear"))]
    assert load(0, (1, None), (1, None), (0, storm)) == []
    assert load(1, (1, None)) == [("osl", hour, "storm", 3)]
    assert load(1, (1, None)) == [("osl", hour, "storm", 3)]
    assert load(2, (0, clear), (0, storm)) == []
