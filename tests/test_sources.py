"""Readers and writers: JSON folders under one schema, partitioned layouts, exports and re-runs.

All records below are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from contrail.operators.flights import arrival_fact
from contrail.schemas import FLIGHT_RECORD
from contrail.sources.sinks import export_parquet, write_partitioned
from contrail.sources.tables import read_json_dir

REC = {"type": "arrival", "status": "landed", "flight": {"iataNumber": "xa1"},
       "arrival": {"iataCode": "sfo", "scheduledTime": "2024-01-05t11:00:00.000", "delay": 7}}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_json_lines_and_arrays_under_one_schema(spark, scratch):
    lines = os.path.join(scratch, "lines", "type=arrival", "a.json")
    _write(lines, json.dumps(REC) + "\n" + json.dumps(dict(REC, status="active", extra=1)) + "\n")
    drifted = dict(REC, arrival={"scheduledTime": "2024-01-06t11:00:00.000", "iataCode": "sfo", "gate": "g1"})
    arrays = os.path.join(scratch, "arrays", "type=arrival", "b.json")
    _write(arrays, json.dumps([REC, drifted]))
    a = read_json_dir(spark, os.path.join(scratch, "lines"), FLIGHT_RECORD)
    b = read_json_dir(spark, os.path.join(scratch, "arrays"), FLIGHT_RECORD, multiline=True)
    assert a.columns == b.columns == [f.name for f in FLIGHT_RECORD.fields]
    assert a.count() == 2 and b.count() == 2
    facts = arrival_fact(a.unionByName(b)).collect()
    assert len(facts) == 3 and {f.arrival_gate for f in facts} == {None, "g1"}
    assert {f.arrival_delay for f in facts} == {7, None}


def test_partitioned_write_replaces_only_its_partitions_and_prunes(spark, scratch):
    path = os.path.join(scratch, "events")
    first = spark.createDataFrame([("lax", "2024-01", 1), ("jfk", "2024-01", 2)], "airport string, month string, v int")
    write_partitioned(first, path, ["airport", "month"])
    write_partitioned(spark.createDataFrame([("lax", "2024-01", 3)], first.schema), path, ["airport", "month"])
    table = spark.read.parquet(path)
    assert sorted((r.airport, r.v) for r in table.collect()) == [("jfk", 2), ("lax", 3)]
    plan = table.where(F.col("airport") == "lax")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(airport" in plan


def test_export_rerun_replaces(spark, scratch):
    path = os.path.join(scratch, "export")
    assert export_parquet(spark.range(5), path) == 5
    assert export_parquet(spark.range(3), path) == 3
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_landed_json_records_carry_file_and_request(spark, scratch):
    base = os.path.join(scratch, "raw", "flights", "arrivals", "LAX", "2024-01-05")
    _write(os.path.join(base, "17.json"), json.dumps(REC) + "\n" + json.dumps(REC) + "\n")
    _write(os.path.join(base, "18.json"), json.dumps(dict(REC, status="active")) + "\n")
    from contrail.sources.tables import read_landed_records

    got = read_landed_records(spark, os.path.join(scratch, "raw")).collect()
    assert sorted((r.file_path, r.request_id, r.status) for r in got) == [
        ("raw/flights/arrivals/LAX/2024-01-05/17.json", 17, "landed"),
        ("raw/flights/arrivals/LAX/2024-01-05/17.json", 17, "landed"),
        ("raw/flights/arrivals/LAX/2024-01-05/18.json", 18, "active")]


def test_export_file_count_follows_the_argument(spark, sf001, scratch):
    from contrail.plans.star import curated_exports

    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    tables = {"large": records, "split": records.limit(100), "small": spark.range(3)}
    for _ in range(2):
        written = {r.table_name: r.rows_written for r in curated_exports(spark, tables, scratch, {"split": 4}).collect()}
        files = {name: len([f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet")]) for name in tables}
        assert files == {"large": 1, "split": 4, "small": 1}
        assert written == {"large": records.count(), "split": 100, "small": 3}


def test_landed_weather_files_give_the_same_rows_as_the_table(spark, sf0001, scratch):
    from contrail.operators.weather import weather_daily
    from contrail.sources.tables import read_landed_weather

    table = spark.read.parquet(f"{sf0001}/weather_daily.parquet")
    for row in table.select("file_path", F.to_json(F.struct("fetched_at", "data")).alias("text")).collect():
        _write(os.path.join(scratch, row.file_path), row.text)
    landed = read_landed_weather(spark, os.path.join(scratch, "raw"))
    assert landed.count() == table.count()
    assert weather_daily(landed).exceptAll(weather_daily(table)).isEmpty()
    assert weather_daily(table).exceptAll(weather_daily(landed)).isEmpty()


def test_control_csv_keeps_texts(spark, scratch):
    from contrail.sources.tables import read_control_csv

    path = os.path.join(scratch, "ranges.csv")
    _write(path, "start_date,end_date\n2024-01-05,02/06/2024\n1-5-2024,\n")
    rows = read_control_csv(spark, path).collect()
    assert [(r.start_date, r.end_date) for r in rows] == [("2024-01-05", "02/06/2024"), ("1-5-2024", None)]
    assert dict(read_control_csv(spark, path).dtypes) == {"start_date": "string", "end_date": "string"}
