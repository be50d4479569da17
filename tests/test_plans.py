"""Physical plans: pushdown, pruning, bounded top-k, map-side aggregation and no Python in the hot path."""

from __future__ import annotations

from contrail.operators import flights
from contrail.plans import enrichment, events, quality
from contrail.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_nested_columns_and_pushes_filters(spark, sf001):
    plan = _plan(flights.arrival_fact(read_table(spark, sf001, "flight_records")))
    assert "PushedFilters: [IsNotNull(type), IsNotNull(status), EqualTo(type,arrival), EqualTo(status,landed)]" in plan
    assert "departure:" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "airline:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_aggregate_map_side(spark, sf001):
    for df in (events.route_delay_stats(spark, sf001), quality.late_status_updates(spark, sf001),
               enrichment.load_weather_hourly(spark, sf001)):
        plan = _plan(df)
        assert "partial_" in plan


def test_no_python_in_query_plans(spark, sf001):
    for df in (enrichment.load_enriched_fact(spark, sf001), events.route_delay_distribution(spark, sf001),
               quality.duplicate_record_report(spark, sf001)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


def test_enrichment_joins_keep_row_count(spark, sf001):
    assert (enrichment.weather_enriched_fact(spark, sf001).count()
            == events.flight_events_unified(spark, sf001).count())


def test_route_reduction_scans_do_not_grow_with_routes(spark, sf001):
    from contrail.operators import routes

    raw = read_table(spark, sf001, "flight_records")
    dep, arr = flights.departure_fact(raw), flights.arrival_fact(raw)
    few = spark.createDataFrame([("lax", "sfo")], "origin string, destination string")
    many = spark.createDataFrame([(o, d) for o in ("lax", "jfk", "ord", "atl", "las", "dfw")
                                  for d in ("sfo", "lax", "mia", "mco", "fll")], "origin string, destination string")
    scans = [_plan(routes.route_departures(dep, arr, r)).count("Scan parquet") for r in (few, many)]
    assert scans[0] == scans[1] == 2


def test_dimension_and_weather_joins_do_not_shuffle_flights(spark, sf001):
    from contrail.plans import star

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (enrichment.load_enriched_fact(spark, sf001), star.fact_dimension_resolve(spark, sf001)):
            assert "SortMergeJoin" not in _plan(df) and "Exchange hashpartitioning" not in _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hourly_weather_prunes_columns(spark, sf001):
    plan = _plan(enrichment.load_weather_hourly(spark, sf001, ()))
    weather_scan = [line for line in plan.split("\n") if "weather_hourly" in line and "ReadSchema" in line]
    assert weather_scan and "humidity" not in weather_scan[0] and "visibility" not in weather_scan[0]
