"""How weather spells and past delays bear on flights: episodes, causes, cancellations and forecast features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.times import floor_to_hour, normalize_code, parse_event_time
from contrail.functions.weather import is_adverse, is_delayed
from contrail.operators.common import join_lookup
from contrail.operators.enrich import join_hourly_weather
from contrail.operators.flights import board_side

# Hours after an episode in which its delays are still felt.
AFTER_HOURS = 3
# Days of history that forecast features look back on.
HISTORY_DAYS = 28


def _hour_number(date, hour):
    """Hours since 1970, so that neighbouring hours differ by one across midnight too."""
    return F.unix_date(date) * 24 + hour


def weather_episodes(hourly: DataFrame) -> DataFrame:
    """Unbroken runs of adverse hours per airport, as long as possible.

    In order, a run's hours and their row numbers grow alike, so their difference names
    the run. An airport has one row per hour, which keeps its window small.
    """
    hours = hourly.where(is_adverse("condition")).select(
        "airport_code", "condition", _hour_number("obs_date", F.col("obs_hour")).alias("n"),
        F.make_timestamp_ntz(F.year("obs_date"), F.month("obs_date"), F.dayofmonth("obs_date"), F.col("obs_hour"),
                             F.lit(0), F.lit(0)).alias("hour_start"))
    run = F.col("n") - F.row_number().over(Window.partitionBy("airport_code").orderBy("n"))
    return hours.withColumn("run", run).groupBy("airport_code", "run").agg(
        F.min("hour_start").alias("start_hour"), F.max("hour_start").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"), F.array_sort(F.collect_set("condition")).alias("conditions"),
        F.min("n").alias("first"), F.max("n").alias("last")).drop("run")


def episode_impact(events: DataFrame, hourly: DataFrame, after: int = AFTER_HOURS) -> DataFrame:
    """Each weather episode with the flights scheduled and delayed in it and in the ``after`` hours that follow.

    Flights are counted per airport-hour first, so the join works on hours, not flights.
    """
    scheduled = events.where(F.col("airport_code").isNotNull() & F.col("scheduled_time").isNotNull())
    counts = scheduled.groupBy(
        "airport_code", _hour_number(F.to_date("scheduled_time"), F.hour("scheduled_time")).alias("n")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(is_delayed("delay_minutes")).alias("late"))
    episode = ["airport_code", "start_hour", "end_hour", "hours", "conditions"]
    spread = weather_episodes(hourly).withColumn("n", F.explode(F.sequence("first", F.col("last") + after)))
    during = F.col("n") <= F.col("last")
    total = lambda rows, name: F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0)).cast("bigint")
    return spread.join(counts, ["airport_code", "n"], "left").groupBy(*episode).agg(
        total(during, "all").alias("flights"), total(during, "late").alias("delayed"),
        total(~during, "all").alias("flights_after"), total(~during, "late").alias("delayed_after"))


def delay_causes(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Departures paired with their arrivals, and which end's adverse weather explains a late arrival.

    ``events`` hold each flight once per direction, so one grouping pairs both ends.
    """
    flight = ["flight_iata", "origin", "destination", "departure_date"]
    rows = join_hourly_weather(events.dropna(subset=flight), hourly)
    end = lambda direction: F.max(F.when(F.col("direction") == direction, F.struct(
        "delay_minutes", F.coalesce("w_condition", F.lit("unknown")).alias("condition"))))
    pairs = rows.groupBy(*flight).agg(end("departure").alias("dep"), end("arrival").alias("arr")).where(
        F.col("dep").isNotNull() & F.col("arr").isNotNull())
    origin, destination = is_adverse("dep.condition"), is_adverse("arr.condition")
    cause = (F.when(~is_delayed("arr.delay_minutes"), "not delayed").when(origin & destination, "both")
             .when(origin, "origin").when(destination, "destination").otherwise("other"))
    return pairs.select(*flight, F.col("dep.delay_minutes").alias("departure_delay"),
                        F.col("arr.delay_minutes").alias("arrival_delay"),
                        F.col("dep.condition").alias("origin_condition"),
                        F.col("arr.condition").alias("destination_condition"), cause.alias("delay_cause"))


def cancellations_by_weather(records: DataFrame, hourly: DataFrame) -> DataFrame:
    """Cancelled and diverted flights per direction and weather condition; all records of a flight count as one."""
    status = normalize_code(F.col("status"))
    rows = records.where(F.col("type").isin("departure", "arrival")).select(
        F.col("type").alias("direction"), F.col("flight.iataNumber").alias("flight_iata"),
        normalize_code(board_side("iataCode")).alias("airport_code"),
        parse_event_time(board_side("scheduledTime")).alias("scheduled_time"),
        F.coalesce(status == "cancelled", F.lit(False)).alias("cancelled"),
        F.coalesce(status == "diverted", F.lit(False)).alias("diverted"))
    key = ["direction", "flight_iata", "airport_code", "scheduled_time"]
    each = rows.dropna(subset=key).groupBy(*key).agg(
        F.max("cancelled").alias("cancelled"), F.max("diverted").alias("diverted"))
    counts = join_hourly_weather(each, hourly).groupBy(
        "direction", F.coalesce("w_condition", F.lit("unknown")).alias("weather_condition")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.count_if(F.col("diverted") & ~F.col("cancelled")).alias("diverted"))
    share = lambda name: (F.col(name) * 100.0 / F.col("flights")).alias(f"pct_{name}")
    return counts.select("*", share("cancelled"), share("diverted"))


def _with_history(departures: DataFrame, keys: list[str], name: str, days: int) -> DataFrame:
    """Add flights and delayed share over the ``days`` before each departure's date, among equal non-NULL ``keys``.

    The running sums go over one row per key and day, not over flights.
    """
    daily = departures.dropna(subset=keys).groupBy(*keys, "departure_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("delayed").alias("late"))
    past = Window.partitionBy(*keys).orderBy(F.unix_date("departure_date")).rangeBetween(-days, -1)
    totals = daily.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("departure_date").alias("_date"),
                          F.coalesce(F.sum("n").over(past), F.lit(0)).alias(f"{name}_flights"),
                          (F.sum("late").over(past) / F.sum("n").over(past)).alias(f"{name}_delayed_share"))
    known = F.when(F.forall(F.array(*keys), lambda key: key.isNotNull()), F.col(keys[0]))
    same = [F.col(key) == F.col(f"_{key}") for key in keys[1:]]
    joined = join_lookup(departures, totals, known, f"_{keys[0]}", F.col("departure_date") == F.col("_date"), *same,
                         spread=("flight_iata", "departure_date"))
    return joined.drop("_date", *[f"_{k}" for k in keys]).fillna(0, [f"{name}_flights"])


def delay_features(events: DataFrame, hourly: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Departures with what was known before them: past delays of carrier and route, and the last full hour's weather.

    History ends the day before the departure, so no feature holds the outcome.
    """
    rows = events.where((F.col("direction") == "departure") & F.col("scheduled_time").isNotNull()).select(
        "flight_iata", "airport_code", "destination", "airline_iata", "departure_date",
        F.col("scheduled_time").alias("departs"), is_delayed("delay_minutes").alias("delayed"))
    rows = _with_history(rows, ["airline_iata"], "carrier", days)
    rows = _with_history(rows, ["airport_code", "destination"], "route", days)
    before = floor_to_hour("departs") - F.expr("INTERVAL 1 HOUR")
    rows = join_hourly_weather(rows.withColumn("scheduled_time", before), hourly)
    return rows.select("flight_iata", "airport_code", "destination", "airline_iata", "departure_date",
                       F.col("departs").alias("scheduled_time"), "carrier_flights", "carrier_delayed_share",
                       "route_flights", "route_delayed_share",
                       F.coalesce("w_condition", F.lit("unknown")).alias("weather_before"), "delayed")
