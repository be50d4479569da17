"""Route reduction, matching of departures to arrivals, and incremental-load joins.

Route lists are small control tables; they are broadcast only after a row-count
check. The large sides are never joined to each other row by row where only a
membership test or an aggregate is wanted: semi-joins test membership against a
de-duplicated key set, and delay propagation aggregates each side per key before
joining, so a hot flight number never turns into a pairwise blow-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import normalize_code
from contrail.operators.common import bounded_broadcast, null_safe_equal


def filter_routes(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Events whose own (origin, destination) is a listed route; each event at most once."""
    listed = routes.select(normalize_code(F.col("origin")).alias("_o"),
                           normalize_code(F.col("destination")).alias("_d")).distinct()
    listed = bounded_broadcast(listed)
    cond = (events["origin"] == listed["_o"]) & (events["destination"] == listed["_d"])
    return events.join(listed, cond, "left_semi")


def handle_nulls(events: DataFrame, required=("actual_time",),
                 defaults=(("delay_minutes", 0), ("delay_reason", "unspecified"))) -> DataFrame:
    """Drop events lacking a required column and fill defaults into the others."""
    return events.dropna(subset=list(required)).fillna(dict(defaults))


def match_flights(dep: DataFrame, arr: DataFrame, origin: str, destination: str, condition=None) -> DataFrame:
    """Pair departures at ``origin`` with arrivals at ``destination`` of the same number and day.

    Every pair is a result row, so repeated inputs multiply. Each side is first reduced
    to distinct (number, day, time, delay) rows with a multiplicity, the join runs on
    those, and the multiplicities are expanded at the end: repeated records cost no
    join work, and the join key includes the day, spreading busy numbers over many keys.
    ``condition`` optionally filters the pairs by their output columns.
    """
    d = (dep.where((F.col("departureairport_iatacode") == origin) & F.col("flight_iatanumber").isNotNull()
                   & F.col("departure_scheduledtime").isNotNull())
         .groupBy("flight_iatanumber", F.to_date("departure_scheduledtime").alias("_day"),
                  "departure_scheduledtime", "departure_delay")
         .agg(F.count(F.lit(1)).alias("_n")))
    a = (arr.where((F.col("arrivalairport_iatacode") == destination) & F.col("flight_iatanumber").isNotNull()
                   & F.col("arrival_scheduledtime").isNotNull())
         .groupBy(F.col("flight_iatanumber").alias("_f"), F.to_date("arrival_scheduledtime").alias("_aday"),
                  "arrival_scheduledtime", "arrival_delay")
         .agg(F.count(F.lit(1)).alias("_m")))
    pairs = d.join(a, (d["flight_iatanumber"] == a["_f"]) & (d["_day"] == a["_aday"]), "inner")
    if condition is not None:
        pairs = pairs.where(condition)
    # One count after the other: no row ever holds an array as long as their product.
    expanded = pairs.withColumn("_k", F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))))
    expanded = expanded.withColumn("_k", F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))))
    return expanded.select("flight_iatanumber", "departure_scheduledtime", "departure_delay",
                           "arrival_scheduledtime", "arrival_delay")


def _complete_distinct(df: DataFrame) -> DataFrame:
    return df.dropna().distinct()


def _routed(fact: DataFrame, routes: DataFrame, airport_col: str, route_side: str) -> DataFrame:
    """Distinct complete fact rows tagged with every route whose ``route_side`` is their airport."""
    r = bounded_broadcast(routes.select(F.col("origin").alias("_o"), F.col("destination").alias("_d")))
    side = "_o" if route_side == "origin" else "_d"
    listed = bounded_broadcast(r.select(F.col(side).alias("_listed")).distinct())
    rows = _complete_distinct(fact.join(listed, fact[airport_col] == listed["_listed"], "left_semi"))
    return rows.join(r, rows[airport_col] == r[side], "inner")


def _flight_keys(fact: DataFrame, airport_col: str) -> DataFrame:
    """Distinct (airport, flight number) pairs of the complete rows of a fact."""
    return (fact.dropna().select(F.col(airport_col).alias("_airport"), F.col("flight_iatanumber").alias("_num"))
            .distinct())


def route_departures(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct complete departures at each route's origin whose number also lands complete at its destination.

    Dates are not compared. Routes are concatenated, so a departure on two listed
    routes appears twice; within a route each distinct row appears once.
    """
    return route_departures_tagged(dep, arr, routes).drop("origin", "destination")


def route_arrivals(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """Mirror of :func:`route_departures`: complete arrivals at a route's destination whose number leaves its origin."""
    return route_arrivals_tagged(dep, arr, routes).drop("origin", "destination")


def route_reduction_counts(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: distinct complete rows before the reduction and rows kept, for both facts."""
    r = routes.select("origin", "destination")

    def counted(df: DataFrame, airport_col: str, name: str, side: str) -> DataFrame:
        per_airport = _complete_distinct(df).groupBy(F.col(airport_col).alias(side)).agg(
            F.count(F.lit(1)).alias(name))
        return per_airport

    dep_in = counted(dep, "departureairport_iatacode", "departures_in", "origin")
    arr_in = counted(arr, "arrivalairport_iatacode", "arrivals_in", "destination")
    dep_kept = (route_departures_tagged(dep, arr, routes).groupBy("origin", "destination")
                .agg(F.count(F.lit(1)).alias("departures_kept")))
    arr_kept = (route_arrivals_tagged(dep, arr, routes).groupBy("origin", "destination")
                .agg(F.count(F.lit(1)).alias("arrivals_kept")))
    out = (r.join(dep_in, "origin", "left").join(arr_in, "destination", "left")
           .join(dep_kept, ["origin", "destination"], "left").join(arr_kept, ["origin", "destination"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("origin", "destination",
                      F.coalesce("departures_in", zero).alias("departures_in"),
                      F.coalesce("departures_kept", zero).alias("departures_kept"),
                      F.coalesce("arrivals_in", zero).alias("arrivals_in"),
                      F.coalesce("arrivals_kept", zero).alias("arrivals_kept"))


def route_departures_tagged(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """:func:`route_departures` with the route it qualified for, as ``origin`` and ``destination``."""
    tagged = _routed(dep, routes, "departureairport_iatacode", "origin")
    keys = _flight_keys(arr, "arrivalairport_iatacode")
    kept = tagged.join(keys, (tagged["_d"] == keys["_airport"]) & (tagged["flight_iatanumber"] == keys["_num"]),
                       "left_semi")
    return kept.withColumnRenamed("_o", "origin").withColumnRenamed("_d", "destination")


def route_arrivals_tagged(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """:func:`route_arrivals` with the route it qualified for, as ``origin`` and ``destination``."""
    tagged = _routed(arr, routes, "arrivalairport_iatacode", "destination")
    keys = _flight_keys(dep, "departureairport_iatacode")
    kept = tagged.join(keys, (tagged["_o"] == keys["_airport"]) & (tagged["flight_iatanumber"] == keys["_num"]),
                       "left_semi")
    return kept.withColumnRenamed("_o", "origin").withColumnRenamed("_d", "destination")


def new_rows(df: DataFrame, existing: DataFrame, keys, broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) is not in ``existing``; repeats of ``df`` kept.

    The target is reduced to its distinct keys first. ``broadcast`` hints the key set,
    after a size check, for targets known to be small.
    """
    target = existing.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    if broadcast:
        target = bounded_broadcast(target)
    return df.join(target, null_safe_equal(df, target, keys, [f"_t_{k}" for k in keys]), "left_anti")


def delay_propagation(dep: DataFrame, arr: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route, how departure delays carry into arrival delays of flights matched by number and day.

    Pairs are all (departure, arrival) combinations of one number and day, as in
    :func:`match_flights`. Their count and delay sums follow from per-key sums of each
    side (sum over pairs of a departure delay is its sum times the arrivals' count), so
    the pairs are never materialized.
    """
    r = bounded_broadcast(routes.select("origin", "destination"))
    d = dep.where(F.col("departure_delay").isNotNull() & F.col("flight_iatanumber").isNotNull()
                  & F.col("departure_scheduledtime").isNotNull())
    d = (d.join(r.select(F.col("origin").alias("_o")).distinct(), d["departureairport_iatacode"] == F.col("_o"))
         .groupBy(F.col("_o").alias("origin"), F.col("flight_iatanumber").alias("num"),
                  F.to_date("departure_scheduledtime").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_dep"), F.sum("departure_delay").alias("s_dep")))
    a = arr.where(F.col("arrival_delay").isNotNull() & F.col("flight_iatanumber").isNotNull()
                  & F.col("arrival_scheduledtime").isNotNull())
    a = (a.join(r.select(F.col("destination").alias("_d")).distinct(), a["arrivalairport_iatacode"] == F.col("_d"))
         .groupBy(F.col("_d").alias("destination"), F.col("flight_iatanumber").alias("num"),
                  F.to_date("arrival_scheduledtime").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_arr"), F.sum("arrival_delay").alias("s_arr")))
    per_key = r.join(d, "origin").join(a, ["destination", "num", "day"])
    totals = per_key.groupBy("origin", "destination").agg(
        F.sum(F.col("n_dep") * F.col("n_arr")).alias("pairs"),
        F.sum(F.col("s_dep") * F.col("n_arr")).alias("sum_dep"),
        F.sum(F.col("s_arr") * F.col("n_dep")).alias("sum_arr"),
    )
    out = routes.select("origin", "destination").join(totals, ["origin", "destination"], "left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    avg_dep = F.try_divide(F.col("sum_dep").cast("double"), F.col("pairs"))
    avg_arr = F.try_divide(F.col("sum_arr").cast("double"), F.col("pairs"))
    return out.select("origin", "destination", pairs.alias("pairs"), avg_dep.alias("avg_departure_delay"),
                      avg_arr.alias("avg_arrival_delay"), (avg_arr - avg_dep).alias("avg_change"))

