"""Jobs that match flights to the weather at their airport and hour, and the reports built on that.

The enriched fact is a left join of the flight events (large) to the airport-hour
weather table (one row per airport and hour, so bounded by airports x hours, not by
flights). The join key includes the hour, which spreads even the busiest airport
over thousands of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import enrich, reports
from contrail.operators.weather import HOURLY_MEASURES, weather_dim, weather_hourly
from contrail.plans.events import load_flight_events
from contrail.plans.sql_fragments import ENRICHED_FACT_SQL, WEATHER_HOURLY_SQL, with_enriched, with_events
from contrail.session import work_dir
from contrail.sources.sinks import export_parquet, publish
from contrail.sources.tables import read_table


def load_weather_hourly(spark: SparkSession, base_dir: str, measures=HOURLY_MEASURES) -> DataFrame:
    """Observations of ``base_dir`` normalized to one row per airport and hour, with the chosen measures."""
    return weather_hourly(read_table(spark, base_dir, "weather_hourly"), measures)


def load_enriched_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight events with their hour's weather and the delay features (only the condition is read)."""
    return enrich.enriched_fact(load_flight_events(spark, base_dir), load_weather_hourly(spark, base_dir, ()))


def weather_hourly_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather observation per airport and hour, written partitioned by airport and date.

    Re-running over data with late rows or corrections replaces the affected airport-days.
    """
    hourly = load_weather_hourly(spark, base_dir)
    return publish(hourly, f"{work_dir(spark, 'weather_hourly')}/weather_hourly", ["airport_code", "obs_date"])


WEATHER_HOURLY_NORMALIZED_SQL = WEATHER_HOURLY_SQL


def weather_enriched_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight event with the weather at its airport and scheduled hour, written as a table and curated Parquet."""
    out = work_dir(spark, "enriched_fact")
    fact = publish(load_enriched_fact(spark, base_dir), f"{out}/standardized/enriched_fact")
    export_parquet(fact, f"{out}/curated/enriched_fact", files=None)
    return fact


WEATHER_ENRICHED_FACT_SQL = ENRICHED_FACT_SQL

_TOP_COLUMNS = ("origin", "destination", "rank", "flight_iata", "scheduled_time", "delay_minutes", "weather_condition")


def top_weather_departure_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten worst weather-related departure delays on each documented route, published as a report table."""
    fact = load_enriched_fact(spark, base_dir)
    report = reports.top_weather_delays(fact, "departure").select(*_TOP_COLUMNS)
    return publish(report, f"{work_dir(spark, 'reports')}/top_weather_departure_delays")


def top_weather_arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten worst weather-related arrival delays on each documented route (weather at the arrival airport)."""
    fact = load_enriched_fact(spark, base_dir)
    return reports.top_weather_delays(fact, "arrival").select(*_TOP_COLUMNS)


def _top_routes_sql(direction: str) -> str:
    return with_enriched(f"""
SELECT origin, destination, CAST(rank AS INTEGER) AS rank, flight_iata, scheduled_time, delay_minutes,
       weather_condition
FROM (SELECT *, row_number() OVER (PARTITION BY origin, destination
          ORDER BY delay_minutes DESC NULLS LAST, scheduled_time ASC NULLS LAST, flight_iata ASC NULLS LAST) AS rank
      FROM fact
      WHERE direction = '{direction}' AND is_weather_delay
        AND (origin, destination) IN (('jfk', 'lax'), ('lax', 'sfo'), ('ord', 'lax'), ('dfw', 'mia')))
WHERE rank <= 10
""")


TOP_WEATHER_DEPARTURE_DELAYS_SQL = _top_routes_sql("departure")
TOP_WEATHER_ARRIVAL_DELAYS_SQL = _top_routes_sql("arrival")


def top_weather_delays_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten worst weather-related delays over all airports, for each direction."""
    fact = load_enriched_fact(spark, base_dir)
    ranked = reports.top_weather_delays(fact, None, routes=None, per=("direction",))
    return ranked.select("direction", "rank", "flight_iata", "airport_code", "origin", "destination",
                         "scheduled_time", "delay_minutes", "weather_condition")


TOP_WEATHER_DELAYS_OVERALL_SQL = with_enriched("""
SELECT direction, CAST(rank AS INTEGER) AS rank, flight_iata, airport_code, origin, destination, scheduled_time,
       delay_minutes, weather_condition
FROM (SELECT *, row_number() OVER (PARTITION BY direction
          ORDER BY delay_minutes DESC NULLS LAST, scheduled_time ASC NULLS LAST, flight_iata ASC NULLS LAST,
                   origin ASC NULLS LAST, destination ASC NULLS LAST) AS rank
      FROM fact WHERE is_weather_delay)
WHERE rank <= 10
""")


def weather_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights, delays and delay minutes per weather condition."""
    return reports.weather_breakdown(load_enriched_fact(spark, base_dir))


WEATHER_BREAKDOWN_SQL = with_enriched("""
SELECT weather_condition, count(*) AS flights, count(*) FILTER (WHERE delay_minutes >= 15) AS delayed_flights,
       count(*) FILTER (WHERE is_weather_delay) AS weather_delays,
       CAST(coalesce(sum(delay_minutes), 0) AS BIGINT) AS total_delay_minutes,
       avg(delay_minutes) FILTER (WHERE delay_minutes >= 15) AS avg_delay_when_delayed
FROM fact GROUP BY weather_condition
""")


def delay_weather_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay category against weather condition, as counts."""
    return reports.delay_weather_matrix(load_enriched_fact(spark, base_dir))


DELAY_WEATHER_MATRIX_SQL = with_enriched("""
SELECT weather_condition,
       count(*) FILTER (WHERE delay_category = 'none') AS "none",
       count(*) FILTER (WHERE delay_category = 'minor') AS minor,
       count(*) FILTER (WHERE delay_category = 'moderate') AS moderate,
       count(*) FILTER (WHERE delay_category = 'severe') AS severe
FROM fact GROUP BY weather_condition
""")


def delay_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: delay count, average delay, percentage related to weather."""
    return reports.delay_kpis(load_enriched_fact(spark, base_dir))


DELAY_KPIS_SQL = with_enriched("""
SELECT count(*) AS total_flights, count(*) FILTER (WHERE delay_minutes >= 15) AS delayed_flights,
       avg(delay_minutes) FILTER (WHERE delay_minutes >= 15) AS avg_delay_minutes,
       100.0 * count(*) FILTER (WHERE is_weather_delay)
         / nullif(count(*) FILTER (WHERE delay_minutes >= 15), 0) AS pct_weather_related
FROM fact
""")


def hourly_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delays by airport and scheduled hour of day, with the weather-related count."""
    return reports.hourly_delay_profile(load_enriched_fact(spark, base_dir))


HOURLY_DELAY_PROFILE_SQL = with_enriched("""
SELECT airport_code, CAST(hour(scheduled_time) AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE delay_minutes >= 15) AS delayed,
       count(*) FILTER (WHERE is_weather_delay) AS weather_delays, avg(delay_minutes) AS avg_delay
FROM fact WHERE airport_code IS NOT NULL AND scheduled_time IS NOT NULL GROUP BY ALL
""")


def weather_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport-hours with scheduled flights but no weather observation."""
    return enrich.weather_coverage_gaps(load_flight_events(spark, base_dir), load_weather_hourly(spark, base_dir, ()))


WEATHER_COVERAGE_GAPS_SQL = with_events(f"""
, wh AS ({WEATHER_HOURLY_SQL})
SELECT airport_code, CAST(scheduled_time AS DATE) AS date, CAST(hour(scheduled_time) AS INTEGER) AS hour,
       count(*) AS events
FROM ev
WHERE airport_code IS NOT NULL AND scheduled_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh WHERE wh.airport_code = ev.airport_code
                   AND wh.obs_date = CAST(ev.scheduled_time AS DATE) AND wh.obs_hour = hour(ev.scheduled_time))
GROUP BY ALL
""")


def weather_condition_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observed weather condition once, flagged adverse or not."""
    return weather_dim(read_table(spark, base_dir, "weather_hourly"))


WEATHER_CONDITION_DIM_SQL = """
SELECT DISTINCT lower(trim(condition)) AS weather_condition,
       lower(trim(condition)) IN ('fog', 'wind', 'rain', 'storm') AS is_adverse
FROM weather_hourly WHERE lower(trim(condition)) <> ''
"""


def weather_ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshness of the weather feed per airport: observations, late ones and the largest lag in hours."""
    obs = read_table(spark, base_dir, "weather_hourly")
    code = F.lower(F.trim(F.col("airport_code")))
    lag = F.col("ingested_at") - F.col("observed_at")
    lag_hours = sum(F.extract(F.lit(part), lag) * hours
                    for part, hours in (("DAY", 24), ("HOUR", 1), ("MINUTE", 1 / 60), ("SECOND", 1 / 3600)))
    rows = obs.select(code.alias("airport_code"), lag_hours.alias("lag")).where(
        F.col("airport_code").isNotNull() & (F.col("airport_code") != ""))
    return rows.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("lag") > 24).alias("late_observations"),
        F.max("lag").alias("max_lag_hours"),
    )


WEATHER_INGEST_LAG_SQL = """
SELECT lower(trim(airport_code)) AS airport_code, count(*) AS observations,
       count(*) FILTER (WHERE ingested_at - observed_at > INTERVAL 24 HOUR) AS late_observations,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3.6e9 AS max_lag_hours
FROM weather_hourly WHERE lower(trim(airport_code)) <> '' GROUP BY 1
"""


def weather_delay_alerts(spark: SparkSession, base_dir: str, minimum: int = enrich.MIN_DELAYED) -> DataFrame:
    """Airport-hours where adverse weather coincides with at least ``minimum`` delayed departures (batch form).

    Delayed departures are counted per airport-hour first (combined map-side), and only
    those counts meet the hour's weather, the same steps the alert stream runs per batch.
    """
    counts = enrich.delayed_counts(read_table(spark, base_dir, "flight_records"))
    return enrich.compute_alerts(counts, load_weather_hourly(spark, base_dir, ()), minimum)


WEATHER_DELAY_ALERTS_SQL = with_enriched("""
SELECT airport_code, date_trunc('hour', scheduled_time) AS hour_start, min(weather_condition) AS weather_condition,
       count(*) AS delayed_departures
FROM fact
WHERE direction = 'departure' AND weather_condition IN ('fog', 'wind', 'rain', 'storm') AND delay_minutes >= 15
  AND scheduled_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
""")


def weather_delay_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport and direction: the delayed share under adverse weather against the share in clear weather.

    ``lift`` is the ratio of the two shares; it is NULL when either share is undefined
    or the clear-weather share is 0.
    """
    from contrail.functions.weather import ADVERSE_CONDITIONS, is_delayed

    fact = load_enriched_fact(spark, base_dir).where(F.col("airport_code").isNotNull())
    adverse = F.col("weather_condition").isin(*ADVERSE_CONDITIONS)
    clear = F.col("weather_condition") == "clear"
    delayed = is_delayed("delay_minutes")
    stats = fact.groupBy("airport_code", "direction").agg(
        F.count_if(adverse).alias("adverse_flights"),
        F.count_if(adverse & delayed).alias("adverse_delayed"),
        F.count_if(clear).alias("clear_flights"),
        F.count_if(clear & delayed).alias("clear_delayed"),
    )
    adverse_share = F.try_divide(F.col("adverse_delayed").cast("double"), F.col("adverse_flights"))
    clear_share = F.try_divide(F.col("clear_delayed").cast("double"), F.col("clear_flights"))
    return stats.select("airport_code", "direction", "adverse_flights", "adverse_delayed", "clear_flights",
                        "clear_delayed", adverse_share.alias("adverse_delay_share"),
                        clear_share.alias("clear_delay_share"),
                        F.try_divide(adverse_share, clear_share).alias("lift"))


WEATHER_DELAY_LIFT_SQL = with_enriched("""
SELECT airport_code, direction, adverse_flights, adverse_delayed, clear_flights, clear_delayed,
       adverse_delayed / nullif(adverse_flights, 0) AS adverse_delay_share,
       clear_delayed / nullif(clear_flights, 0) AS clear_delay_share,
       (adverse_delayed / nullif(adverse_flights, 0)) / nullif(clear_delayed / nullif(clear_flights, 0), 0) AS lift
FROM (SELECT airport_code, direction,
             count(*) FILTER (WHERE weather_condition IN ('fog', 'wind', 'rain', 'storm')) AS adverse_flights,
             count(*) FILTER (WHERE weather_condition IN ('fog', 'wind', 'rain', 'storm') AND delay_minutes >= 15)
               AS adverse_delayed,
             count(*) FILTER (WHERE weather_condition = 'clear') AS clear_flights,
             count(*) FILTER (WHERE weather_condition = 'clear' AND delay_minutes >= 15) AS clear_delayed
      FROM fact WHERE airport_code IS NOT NULL GROUP BY airport_code, direction)
""")
