"""Merges and landings keep every row: missing keys, stopped publishes, repeated fetches and strict JSON.

All records and response bodies below are made up for the tests, some of them deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from contrail.functions.times import hour_bucket, parse_event_time, to_day
from contrail.operators import quality
from contrail.operators.ingest import fetch_responses, land_raw
from contrail.operators.responses import classify_records
from contrail.plans.conformance import build_flight_conformance, read_conformance, refresh_partitions
from contrail.schemas import LANDED_FLIGHT_RECORD
from contrail.streaming import merge

RECORD = {"type": "departure", "status": "active", "flight": {"iataNumber": "xa1"},
          "departure": {"iataCode": "jfk", "scheduledTime": "2024-01-05t11:00:00.000", "delay": 7}}


def _landed(spark, *codes):
    rows = [{**RECORD, "file_path": f"raw/flights/departures/JFK/2024-01-05/{n}.json", "request_id": n,
             "departure": {**RECORD["departure"], "iataCode": code}} for n, code in enumerate(codes)]
    return spark.read.schema(LANDED_FLIGHT_RECORD).json(spark.sparkContext.parallelize(map(json.dumps, rows)))


def test_missing_and_blank_airports_survive_a_refresh(spark, scratch):
    requests = spark.createDataFrame([], "request_id long, airport string, requested_at timestamp_ntz")
    paths = build_flight_conformance(_landed(spark, None, "jfk"), requests, scratch)
    refresh_partitions(_landed(spark, " ", "lax"), requests, paths["table"])
    refresh_partitions(_landed(spark, " "), requests, paths["table"])
    assert sorted(map(str, (r.airport_code for r in read_conformance(spark, paths["table"]).collect()))) == [
        "", "None", "jfk", "lax"]


def test_stopped_publish_is_finished_on_replay(spark, scratch, monkeypatch):
    path, schema = f"{scratch}/table", "k string, v int"

    def step(rows, epoch):
        merge.merge_into_partitions(spark.createDataFrame(rows, schema), path, ["k"],
                                    lambda df: df.groupBy("k").agg(F.max("v").alias("v")), schema, epoch)

    def stop(*_):
        raise RuntimeError("stopped")

    step([("a", 1), ("b", 5)], 0)
    publish = merge.write_partitioned
    monkeypatch.setattr(merge, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        step([("a", 3)], 1)
    monkeypatch.setattr(merge, "write_partitioned", publish)
    # The stop may have removed the partition that was being replaced.
    publish(spark.createDataFrame([("a", -1)], schema), path, ["k"])
    step([("a", 3)], 1)
    step([("b", 2)], 2)
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).select("k", "v").collect())) == [("a", 3), ("b", 5)]


def test_only_whole_json_values_are_records(spark):
    good = json.dumps(RECORD)
    repeated = good[:-1] + ', "status": "landed"}'
    bodies = [good + " trailing", f"[{good}] junk", f"[{good}][{good}]", f"[{good}, {repeated}]", "[]", " ", None,
              f"{good}\n\n{{", '[{"a":1}', f'{good}],[1']
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    valid, rejects = classify_records(rows)
    assert sorted((r.response_id, r.record_index, r.status) for r in valid.collect()) == [
        (3, 0, "active"), (3, 1, "landed"), (7, 0, "active")]
    assert sorted((r.response_id, -1 if r.record_index is None else r.record_index, r.reason)
                  for r in rejects.collect()) == [
        (0, 0, "unparseable"), (1, -1, "unparseable"), (2, -1, "unparseable"), (5, -1, "empty body"),
        (6, -1, "empty body"), (7, 1, "unparseable"), (8, -1, "unparseable"), (9, 0, "unparseable")]
    assert valid._jdf.queryExecution().executedPlan().toString().count("Scan ") == 1


def test_fetched_responses_are_landed_and_validated(spark, scratch):
    body = json.dumps([RECORD])

    def service(url, timeout):
        return 200, body

    day = dt.date(2024, 1, 5)
    requests = spark.createDataFrame([("jfk", "departure", day, f"https://x.invalid/{n}") for n in range(40)],
                                     "airport string, direction string, request_date date, url string")
    fetched = fetch_responses(requests, service)
    assert fetched.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 8
    columns = ["response_id", "direction", "airport", "request_date", "body"]
    first, later = fetched.select(columns).checkpoint(), fetched.limit(3).select(columns).checkpoint()
    for responses in (first, first, later):
        land_raw(responses, f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == 43 and classify_records(landed)[0].count() == 43


def test_landing_keeps_responses_without_a_board(spark, scratch):
    schema = "response_id long, direction string, airport string, request_date date, body string"
    for rows in ([(1, "", "", None, "a")], [(2, "", "", None, "b")], [(2, "", "", None, "b"), (3, None, "lax", None, "")]):
        land_raw(spark.createDataFrame(rows, schema), f"{scratch}/landed")
    stored = spark.read.schema(schema).parquet(f"{scratch}/landed")
    columns = ["response_id", "direction", "airport", "request_date", "body"]
    assert sorted(map(tuple, stored.select(columns).collect())) == [(1, "", "", None, "a"), (2, "", "", None, "b"), (3, None, "lax", None, "")]


def test_reconciliation_shows_missing_rows(spark):
    landed = _landed(spark, "jfk", "lax", "sfo")
    report = quality.reconcile_counts(quality.file_row_counts(landed), landed.limit(2)).first()
    assert (report.expected_rows, report.actual_rows, report.matches) == (3, 2, False)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([("2024-03-10t02:45:00.000",)], "t string").select(
            hour_bucket(parse_event_time("t")).alias("hour"),
            parse_event_time(F.concat("t", F.lit("\n"))).alias("broken"),
            to_day(F.lit("2024-03-10\n")).alias("day")).first()
        assert tuple(row) == ("2024-03-10 02:00", None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
