"""Route reduction, matching and delay propagation on hand-written facts, checked by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

from contrail.operators import routes

DEP_SCHEMA = ("codeshared_airline_iatacode string, codeshared_flight_iatanumber string, flight_iatanumber string, "
              "departure_actualtime timestamp_ntz, departure_estimatedtime timestamp_ntz, "
              "departure_scheduledtime timestamp_ntz, departure_gate string, departureairport_iatacode string, "
              "departure_estimatedrunway string, departure_actualrunway string, departure_delay bigint")
ARR_SCHEMA = ("codeshared_airline_iatacode string, codeshared_flight_iatanumber string, flight_iatanumber string, "
              "arrival_actualtime timestamp_ntz, arrival_estimatedtime timestamp_ntz, arrival_gate string, "
              "arrivalairport_iatacode string, arrival_estimatedrunway string, arrival_actualrunway string, "
              "arrival_delay bigint, arrival_scheduledtime timestamp_ntz, type string")

SIX_ROUTES = [("lax", "sfo"), ("jfk", "lax"), ("ord", "lax"), ("atl", "mco"), ("las", "fll"), ("dfw", "mia")]


def t(day, hour=9):
    return dt.datetime(2024, 1, day, hour, 0) if day <= 31 else dt.datetime(2024, 3, day - 31, hour, 0)


def dep(num, airport, day, codeshare="zz1", delay=5):
    ts = t(day)
    return ("zz", codeshare, num, ts, ts, ts, "g1", airport, "r", "r", delay)


def arr(num, airport, day, codeshare="zz1", delay=5):
    ts = t(day, 11)
    return ("zz", codeshare, num, ts, ts, "g2", airport, "r", "r", delay, ts, "arrival")


def _facts(spark):
    deps = [dep("xa1", "lax", 5), dep("xa2", "lax", 5), dep("xa2", "lax", 6), dep("xa3", "lax", 5),
            dep("xa3", "lax", 5), dep("xa4", "lax", 5, codeshare=None), dep("xa5", "jfk", 5), dep("xa5", "ord", 5),
            dep("xa6", "ord", 5), dep("xa7", "dfw", 5)]
    arrs = [arr("xa1", "sfo", 5), arr("xa2", "sfo", 32), arr("xa3", "sfo", 5), arr("xa4", "sfo", 5),
            arr("xa5", "lax", 5), arr("xa6", "jfk", 5)]
    return spark.createDataFrame(deps, DEP_SCHEMA), spark.createDataFrame(arrs, ARR_SCHEMA)


def _routes(spark, pairs):
    return spark.createDataFrame(pairs, "origin string, destination string")


def test_route_departures_and_arrivals(spark):
    d, a = _facts(spark)
    got_d = Counter(r.flight_iatanumber for r in routes.route_departures(d, a, _routes(spark, SIX_ROUTES)).collect())
    got_a = Counter(r.flight_iatanumber for r in routes.route_arrivals(d, a, _routes(spark, SIX_ROUTES)).collect())
    assert got_d == Counter({"xa1": 1, "xa2": 2, "xa3": 1, "xa5": 2})
    assert got_a == Counter({"xa1": 1, "xa2": 1, "xa3": 1, "xa5": 2})
    with_ord_jfk = _routes(spark, SIX_ROUTES + [("ord", "jfk")])
    assert Counter(r.flight_iatanumber for r in routes.route_departures(d, a, with_ord_jfk).collect())["xa6"] == 1
    assert Counter(r.flight_iatanumber for r in routes.route_arrivals(d, a, with_ord_jfk).collect())["xa6"] == 1


def test_route_reduction_counts(spark):
    d, a = _facts(spark)
    got = {(r.origin, r.destination): r for r in
           routes.route_reduction_counts(d, a, _routes(spark, SIX_ROUTES)).collect()}
    assert (got[("lax", "sfo")].departures_in, got[("lax", "sfo")].departures_kept) == (4, 4)
    assert (got[("lax", "sfo")].arrivals_in, got[("lax", "sfo")].arrivals_kept) == (4, 3)
    assert (got[("dfw", "mia")].departures_in, got[("dfw", "mia")].departures_kept) == (1, 0)
    assert got[("atl", "mco")].departures_in == 0


def test_match_flights_multiplies_repeats(spark):
    deps = [dep("xb1", "lax", 5, delay=10), dep("xb1", "lax", 5, delay=10), dep("xb1", "lax", 6), dep("xb2", "lax", 5),
            dep(None, "lax", 5)]
    arrs = [arr("xb1", "sfo", 5, delay=20), arr("xb1", "sfo", 5, delay=30), arr("xb1", "sfo", 7),
            arr("xb2", "mia", 5), arr(None, "sfo", 5)]
    d, a = spark.createDataFrame(deps, DEP_SCHEMA), spark.createDataFrame(arrs, ARR_SCHEMA)
    got = Counter(tuple(r) for r in routes.match_flights(d, a, "lax", "sfo").collect())
    expected = Counter()
    for x, y in product(deps, arrs):
        if x[7] == "lax" and y[6] == "sfo" and x[2] is not None and x[2] == y[2] and x[5].date() == y[10].date():
            expected[(x[2], x[5], x[10], y[10], y[9])] += 1
    assert got == expected and sum(got.values()) == 4


def test_delay_propagation_matches_explicit_pairs(spark):
    deps = [dep("xc1", "lax", 5, delay=10), dep("xc1", "lax", 5, delay=20), dep("xc2", "lax", 5, delay=None),
            dep("xc3", "jfk", 5, delay=0)]
    arrs = [arr("xc1", "sfo", 5, delay=15), arr("xc1", "sfo", 5, delay=25), arr("xc1", "sfo", 5, delay=35),
            arr("xc3", "lax", 5, delay=-3)]
    d, a = spark.createDataFrame(deps, DEP_SCHEMA), spark.createDataFrame(arrs, ARR_SCHEMA)
    pairs_list = [("lax", "sfo"), ("jfk", "lax"), ("dfw", "mia")]
    got = {(r.origin, r.destination): r for r in routes.delay_propagation(d, a, _routes(spark, pairs_list)).collect()}
    pairs = [(x[10], y[9]) for x, y in product(deps, arrs)
             if x[7] == "lax" and y[6] == "sfo" and x[2] == y[2] and x[5].date() == y[10].date()
             and x[10] is not None and y[9] is not None]
    r = got[("lax", "sfo")]
    assert r.pairs == len(pairs) == 6
    assert abs(r.avg_departure_delay - sum(p[0] for p in pairs) / 6) < 1e-9
    assert abs(r.avg_arrival_delay - sum(p[1] for p in pairs) / 6) < 1e-9
    assert abs(r.avg_change - sum(p[1] - p[0] for p in pairs) / 6) < 1e-9
    assert got[("jfk", "lax")].pairs == 1 and got[("jfk", "lax")].avg_change == -3.0
    assert got[("dfw", "mia")].pairs == 0 and got[("dfw", "mia")].avg_change is None


def test_new_rows_null_safe(spark):
    rows = [("a", "lax", t(5)), ("a", "lax", t(5)), (None, "lax", t(5)), ("b", None, None)]
    existing = [(None, "lax", t(5)), ("b", None, None), ("b", None, None)]
    schema = "flight_iatanumber string, departureairport_iatacode string, departure_scheduledtime timestamp_ntz"
    got = routes.new_rows(spark.createDataFrame(rows, schema), spark.createDataFrame(existing, schema),
                          ["flight_iatanumber", "departureairport_iatacode", "departure_scheduledtime"]).collect()
    assert sorted(r.flight_iatanumber for r in got) == ["a", "a"]


def test_match_flights_condition_filters_pairs(spark):
    from pyspark.sql import functions as F

    deps = [dep("xd1", "lax", 5, delay=10), dep("xd2", "lax", 5, delay=50)]
    arrs = [arr("xd1", "sfo", 5, delay=5), arr("xd2", "sfo", 5, delay=60)]
    d, a = spark.createDataFrame(deps, DEP_SCHEMA), spark.createDataFrame(arrs, ARR_SCHEMA)
    got = routes.match_flights(d, a, "lax", "sfo", condition=F.col("arrival_delay") > F.col("departure_delay"))
    assert [r.flight_iatanumber for r in got.collect()] == ["xd2"]
