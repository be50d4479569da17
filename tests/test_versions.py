"""Tables in versions: stops lose nothing, earlier versions stay, and monthly loads end as a full build would.

Small tables below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from contrail.operators.flights import FLIGHT_EVENT_COLUMNS
from contrail.operators.quality import EVENT_KEY
from contrail.plans.conformance import PARTITION_COLUMNS, conformance_schema, conformed_events
from contrail.plans.monthly_loads import NOT_LOGGED, flight_table_versions, load_by_month, version_changes
from contrail.sources import versions
from contrail.sources.versions import merge_version, read_version, write_version

LETTERS = "k string, v int"


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def content(spark, path, schema, number=None):
    return sorted(map(tuple, read_version(spark, path, schema, ["k"], number).collect()))


def test_stopped_loads_are_never_read(spark, scratch, monkeypatch):
    path, rows = f"{scratch}/table", lambda *values: spark.createDataFrame(values, LETTERS)
    schema = rows(("a", 1)).schema
    assert content(spark, path, schema) == []
    merge_version(rows(("a", 1), ("b/ %", 5)), path, ["k"], largest, schema, "first")
    write = DataFrameWriter.parquet
    for stop_at in ("/data", "/versions/"):
        def stop(writer, target, *args, stop_at=stop_at, **options):
            if stop_at == "/data":
                write(writer, target, *args, **options)
            if stop_at in target:
                raise RuntimeError("stopped")
            return write(writer, target, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            merge_version(rows(("a", 3), ("c", 1)), path, ["k"], largest, schema, "second")
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert content(spark, path, schema) == [("a", 1), ("b/ %", 5)]
    for _ in range(2):
        merge_version(rows(("a", 3), ("c", 1)), path, ["k"], largest, schema, "second")
    write_version(rows(("d", 9)), path, ["k"], "third", whole=True)
    merge_version(rows(("d", 2), ("e", 4)), path, ["k"], largest, schema)
    assert [content(spark, path, schema, n) for n in range(4)] == [
        [("a", 1), ("b/ %", 5)], [("a", 3), ("b/ %", 5), ("c", 1)], [("d", 9)], [("d", 9), ("e", 4)]]
    assert content(spark, path, schema) == content(spark, path, schema, 3)
    with pytest.raises(ValueError):
        write_version(rows(("a", 1)), path, ["k"], "no/name")


def test_replaced_partitions_are_not_scanned(spark, scratch):
    rows = spark.range(20).select(F.concat(F.lit("k"), F.col("id") % 4).alias("k"), F.col("id").cast("int").alias("v"))
    for load in ("a", "b"):
        write_version(rows, scratch, ["k"], load)
    plan = read_version(spark, scratch, rows.schema, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_monthly_loads_equal_full_builds(spark, sf0001, scratch):
    records = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    requests = spark.read.parquet(f"{sf0001}/request_log.parquet").where("request_id % 5 != 0").checkpoint()
    table = load_by_month(records, requests, scratch)
    assert load_by_month(records, requests, scratch) == table
    known = versions.versions(spark, table)
    changes = {row.load: (row.added_rows, row.changed_rows) for row in version_changes(spark, table).collect()}
    assert [v.load for v in known] == sorted(changes) and known[-1].load == NOT_LOGGED and len(known) > 3
    events, schema = {}, conformance_schema(spark)
    at = [FLIGHT_EVENT_COLUMNS.index(name) for name in EVENT_KEY]
    for version in (known[0], known[1], known[len(known) // 2], known[-1]):
        until = requests.where(F.date_format("requested_at", "yyyy-MM") <= version.load).select("request_id")
        part = records if version.load == NOT_LOGGED else records.join(until, "request_id", "left_semi")
        full = conformed_events(part, requests).select(*FLIGHT_EVENT_COLUMNS).collect()
        stored = read_version(spark, table, schema, PARTITION_COLUMNS, version.number).select(*FLIGHT_EVENT_COLUMNS).collect()
        assert sorted(map(str, full)) == sorted(map(str, stored))
        events[version.number] = {tuple(row[i] for i in at): row for row in stored}
    first, second = events[0], events[1]
    assert changes[known[0].load] == (len(first), 0)
    assert changes[known[1].load] == (len(second.keys() - first.keys()), sum(first[k] != second[k] for k in first))


def test_table_rows_add_up(spark, sf0001):
    rows = sorted(flight_table_versions(spark, sf0001).collect(), key=lambda r: r.table_rows)
    assert [r.table_rows for r in rows] == [sum(r.added_rows for r in rows[:n + 1]) for n in range(len(rows))]


def test_versions_are_compared_in_one_scan(spark, scratch):
    schema = "k string, v int"
    for load, whole, rows in (("a", False, [("x", 1), ("y", 1)]), ("b", False, [("x", 2)]), ("c", True, [("y", 3)]),
                              ("d", False, [("x", 4), ("y", 4)])):
        write_version(spark.createDataFrame(rows, schema), scratch, ["k"], load, whole)
    sides = versions.version_sides(spark, scratch, spark.createDataFrame([], schema).schema, ["k"])
    # The third load replaced the table, so nothing stood at x before the last one.
    assert sorted((r.load, r.new, r.k, r.v) for r in sides.collect()) == [
        ("a", True, "x", 1), ("a", True, "y", 1), ("b", False, "x", 1), ("b", True, "x", 2), ("c", False, "y", 1),
        ("c", True, "y", 3), ("d", False, "y", 3), ("d", True, "x", 4), ("d", True, "y", 4)]
    assert sides._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2  # the data and its listing


def test_a_merge_reduces_its_rows_once(spark, scratch):
    calls = []
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    merge_version(rows, scratch, ["k"], lambda found: calls.append(1) or largest(found), rows.schema)
    assert content(spark, scratch, rows.schema) == [("a", 2)] and len(calls) == 1
