"""Verified loads, re-runs and quality checks on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail.operators import loads, quality
from contrail.operators.enrich import enriched_fact
from contrail.operators.weather import weather_hourly
from contrail.schemas import HOURLY_OBSERVATION, LANDED_FLIGHT_RECORD


def test_verified_append_compares_the_increase(spark, scratch):
    target = os.path.join(scratch, "t")
    spark.range(5).write.parquet(target)
    result = loads.verified_append(spark, spark.range(3).checkpoint(), target)
    assert (result.rows_before, result.rows_appended, result.rows_after, result.matches) == (5, 3, 8, True)


def test_insert_only_dimension_rejects_null_and_reruns_insert_nothing(spark, scratch):
    target = os.path.join(scratch, "airlines")
    schema = "airline_iatacode string, airline_icaocode string, airline_name string"
    spark.createDataFrame([("xa", "xaa", "Xa Air")], schema).write.parquet(target)
    batch = spark.createDataFrame([("xa", "xaa", "Xa Air"), ("xb", "xbb", "Xb Air"), ("xb", "xbx", "Xb Air"),
                                   (None, "unk", "Nobody")], schema)
    inserted, result = loads.insert_only_dimension(spark, batch, target, "airline_iatacode")
    assert [r.airline_iatacode for r in inserted.collect()] == ["xb"] and result.matches
    again, result2 = loads.insert_only_dimension(spark, batch, target, "airline_iatacode")
    assert again.count() == 0 and result2.rows_appended == 0 and result2.matches
    assert spark.read.parquet(target).count() == 2


def test_insert_new_keys_twice_appends_once(spark, scratch):
    target = os.path.join(scratch, "served")
    schema = "k string, v int"
    spark.createDataFrame([("a", 1)], schema).write.parquet(target)
    batch = spark.createDataFrame([("a", 2), ("b", 3), ("b", 3), (None, 4)], schema)
    _, first = loads.insert_new_keys(spark, batch, target, ["k"])
    _, second = loads.insert_new_keys(spark, batch, target, ["k"])
    assert (first.rows_appended, first.matches) == (3, True)
    assert (second.rows_appended, second.matches) == (0, True)


def _record(**kw):
    base = {"file_path": "raw/flights/arrivals/LAX/2024-01-05/1.json", "request_id": 1, "type": "arrival",
            "status": "landed", "departure": None, "arrival": None, "airline": None, "flight": None,
            "codeshared": None}
    base.update(kw)
    return base


def test_null_profile_counts_whole_structs_only(spark):
    arrival_without_gate = {"iataCode": "lax", "gate": None}
    rows = [_record(codeshared=None, arrival=arrival_without_gate),
            _record(codeshared={"airline": None, "flight": None}, arrival=arrival_without_gate)]
    df = spark.createDataFrame(rows, LANDED_FLIGHT_RECORD)
    got = {r.column_name: r.null_count for r in quality.null_profile(df, quality.RAW_COLUMNS).collect()}
    assert got["codeshared"] == 1 and got["arrival"] == 0 and got["departure"] == 2


def test_reconcile_counts_per_direction(spark):
    rows = [_record(), _record(), _record(file_path="raw/flights/departures/ORD/2024-01-05/2.json")]
    df = spark.createDataFrame(rows, LANDED_FLIGHT_RECORD)
    got = {r.direction: r for r in quality.reconcile_counts(quality.file_row_counts(df), df).collect()}
    assert (got["arrival"].expected_rows, got["arrival"].actual_rows, got["arrival"].matches) == (2, 2, True)
    assert got["departure"].actual_rows == 1


def test_hourly_weather_match_keeps_row_count(spark):
    obs = [(1, 1, "LAX ", dt.datetime(2024, 1, 5, 9, 10), None, None, None, None, None, None, "Fog",
            dt.datetime(2024, 1, 5, 9, 20)),
           (2, 1, "lax", dt.datetime(2024, 1, 5, 9, 51), None, None, None, None, None, None, "rain ",
            dt.datetime(2024, 1, 5, 10, 0)),
           (2, 1, "lax", dt.datetime(2024, 1, 5, 9, 51), None, None, None, None, None, None, "rain ",
            dt.datetime(2024, 1, 5, 10, 0))]
    hourly = weather_hourly(spark.createDataFrame(obs, HOURLY_OBSERVATION))
    events = spark.createDataFrame(
        [("departure", "x1", "lax", "lax", "sfo", dt.datetime(2024, 1, 5, 9, 30), 40),
         ("departure", "x1", "lax", "lax", "sfo", dt.datetime(2024, 1, 5, 9, 30), 40),
         ("departure", "x2", "lax", "lax", "sfo", dt.datetime(2024, 1, 5, 11, 0), 200),
         ("departure", "x3", None, None, "sfo", None, None)],
        "direction string, flight_iata string, airport_code string, origin string, destination string, "
        "scheduled_time timestamp_ntz, delay_minutes int")
    got = enriched_fact(events, hourly).orderBy("flight_iata").collect()
    assert len(got) == 4
    assert [r.weather_condition for r in got] == ["rain", "rain", "unknown", "unknown"]
    assert [r.is_weather_delay for r in got] == [True, True, False, False]
    assert [r.delay_category for r in got] == ["minor", "minor", "severe", "none"]


def test_dedupe_is_independent_of_partitioning(spark):
    from contrail.operators.flights import FLIGHT_EVENT_COLUMNS
    from contrail.plans.events import load_flight_events

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    events = load_flight_events(spark, base)
    a = quality.dedupe_flights(events).collect()
    b = quality.dedupe_flights(events.repartition(7, "delay_minutes")).collect()

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(a, key=key) == sorted(b, key=key)
    assert len(a) == events.select(*quality.EVENT_KEY).distinct().count()
    assert list(events.columns) == list(FLIGHT_EVENT_COLUMNS)
    assert events.agg(F.count(F.lit(1))).first()[0] >= len(a)


def test_nested_null_profile_counts_members(spark):
    rows = [_record(arrival={"iataCode": "lax", "gate": None}), _record(arrival=None)]
    df = spark.createDataFrame(rows, LANDED_FLIGHT_RECORD)
    got = {r.column_name: r.null_count for r in quality.null_profile(df, ["arrival"], nested=True).collect()}
    assert got["arrival"] == 1 and got["arrival.gate"] == 2 and got["arrival.iataCode"] == 1


def test_refreshed_table_reports_what_changed_and_is_stable(spark, scratch):
    schema = "number string, seen timestamp_ntz, gate string"
    at = [dt.datetime(2024, 5, 1, hour) for hour in range(3)]
    stored = spark.createDataFrame([("A", at[0], "1"), ("A", at[1], "2"), ("B", at[2], "3"), (None, None, "4")], schema)
    fresh = spark.createDataFrame([("B", at[1], "5"), ("B", None, "6"), ("C", at[0], None)], schema)
    table, report = loads.refresh_served(fresh, stored, f"{scratch}/first", ["number"], "seen")
    expected = {("A", at[1], "2"), ("B", at[1], "5"), ("C", at[0], None), (None, None, "4")}
    assert {tuple(r) for r in table.collect()} == expected and table.count() == 4
    assert report.first().asDict() == {"keys": 4, "added": 1, "corrected": 1, "freed_of_repeats": 1}
    again, report = loads.refresh_served(fresh, table, f"{scratch}/second", ["number"], "seen")
    assert {tuple(r) for r in again.collect()} == expected
    assert report.first().asDict() == {"keys": 4, "added": 0, "corrected": 0, "freed_of_repeats": 0}


def test_repeated_records_are_found_without_shuffling_whole_records(spark):
    def record(gate, terminal=None, number="xa1"):
        return ("raw/a.json", 1, "departure", "active", {"gate": gate, "terminal": terminal, "scheduledTime": "t"},
                None, None, {"iataNumber": number}, None)

    raw = spark.createDataFrame([record("1"), record("1"), record("1"), record(None, "1"), record("1", "1"),
                                 record("2", number=None), record("2", number=None)], LANDED_FLIGHT_RECORD)
    found = quality.duplicate_records(raw)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("raw/a.json", 1, "xa1", "t", 3), ("raw/a.json", 1, None, "t", 2)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
