"""Small building-block operators on hand-written rows."""

from __future__ import annotations

import os

from contrail.operators.common import dedupe_by_key, distinct_rows, drop_incomplete, merge_batches
from contrail.operators.flights import filter_airport, filter_status, flatten, tag_direction
from contrail.sources.sinks import promote_tables


def test_flatten_filter_and_tag(spark):
    df = spark.createDataFrame([("arrival", "landed", ("LAX", 5)), ("arrival", "Landed", ("lax", 6)),
                                ("departure", "landed", ("lax", 7))],
                               "type string, status string, arrival struct<iataCode: string, delay: bigint>")
    flat = flatten(filter_status(df, "arrival", ["landed"]), [("code", "arrival.iataCode"), ("d", "arrival.delay")])
    assert [tuple(r) for r in tag_direction(flat, "arrival", drop=("d",)).collect()] == [("LAX", "arrival")]
    assert filter_airport(flat, "code", ["lax"]).count() == 0


def test_dedupe_distinct_and_incomplete(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("a", 1, "y"), (None, 3, None), (None, 0, "z")],
                               "k string, v int, w string")
    assert distinct_rows(df).count() == 4
    assert drop_incomplete(df).count() == 3
    assert drop_incomplete(df, ["k"]).count() == 3
    got = {(r.k, r.v, r.w) for r in dedupe_by_key(df, ["k"], order=["v"]).collect()}
    assert got == {("a", 1, "y"), (None, 0, "z")}


def test_merge_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2, 3.0)], "s string, id int, extra double")
    merged = merge_batches([a, b])
    assert merged.columns == ["id", "s", "extra"]
    assert sorted((r.id, r.s, r.extra) for r in merged.collect()) == [(1, "x", None), (2, "y", 3.0)]


def test_promote_tables(spark, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.createDataFrame([("2024-01-05",)], "day string").write.parquet(f"{src}/weather")
    spark.range(4).write.parquet(f"{src}/numbers")
    written = promote_tables(spark, src, dst, ["weather", "numbers"],
                             transform=lambda name, df: df.selectExpr("CAST(day AS DATE) AS day")
                             if name == "weather" else df)
    assert written == {"weather": 1, "numbers": 4}
    assert dict(spark.read.parquet(f"{dst}/weather").dtypes) == {"day": "date"}
