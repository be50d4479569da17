"""Reference SQL (DuckDB dialect) for the shared building blocks of the jobs.

The job modules compose these fragments into reference statements that state what
each job returns, independently of the DataFrame code; the tests run both over the
same tables and compare the results. Table names are those of the landed data.
"""

from __future__ import annotations

# Shape of a parseable event time after its separator is fixed.
_EVENT_TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def event_time_sql(expr: str) -> str:
    """SQL expression parsing an event time text, NULL unless exactly well formed."""
    fixed = f"replace({expr}, 't', 'T')"
    return (f"(CASE WHEN regexp_full_match({fixed}, '{_EVENT_TIME_SHAPE}') "
            f"THEN try_strptime({fixed}, '%Y-%m-%dT%H:%M:%S.%g') END)")


def board_side_sql(field: str) -> str:
    """SQL expression for a field of the side named by the record's type."""
    return (f"(CASE WHEN type = 'departure' THEN departure.{field} "
            f"WHEN type = 'arrival' THEN arrival.{field} END)")


FLIGHT_EVENTS_SQL = f"""
SELECT type AS direction, status,
       flight.iataNumber AS flight_iata, flight.icaoNumber AS flight_icao,
       airline.iataCode AS airline_iata,
       codeshared.flight.iataNumber AS codeshared_flight_iatanumber,
       lower(trim(departure.iataCode)) AS origin,
       lower(trim(arrival.iataCode)) AS destination,
       CASE WHEN type = 'departure' THEN lower(trim(departure.iataCode))
            ELSE lower(trim(arrival.iataCode)) END AS airport_code,
       CAST({event_time_sql('departure.scheduledTime')} AS DATE) AS departure_date,
       {event_time_sql(board_side_sql('scheduledTime'))} AS scheduled_time,
       {event_time_sql(board_side_sql('estimatedTime'))} AS estimated_time,
       {event_time_sql(board_side_sql('actualTime'))} AS actual_time,
       {board_side_sql('gate')} AS gate,
       {board_side_sql('terminal')} AS terminal,
       {board_side_sql('actualRunway')} AS runway,
       CAST({board_side_sql('delay')} AS INTEGER) AS delay_minutes,
       {board_side_sql('delayReason')} AS delay_reason
FROM flight_records
WHERE (type = 'departure' AND status = 'active') OR (type = 'arrival' AND status = 'landed')
"""

WEATHER_HOURLY_SQL = """
SELECT airport_code, obs_date, obs_hour, observed_at, temperature, wind_speed, humidity,
       precipitation_type, precipitation_intensity, visibility, condition
FROM (
    SELECT lower(trim(airport_code)) AS airport_code,
           CAST(observed_at AS DATE) AS obs_date,
           CAST(hour(observed_at) AS INTEGER) AS obs_hour,
           observed_at, temperature, wind_speed, humidity, precipitation_type,
           precipitation_intensity, visibility, lower(trim(condition)) AS condition,
           row_number() OVER (PARTITION BY lower(trim(airport_code)), CAST(observed_at AS DATE), hour(observed_at)
                              ORDER BY observed_at DESC, ingested_at DESC, obs_id DESC) AS rn
    FROM weather_hourly
    WHERE lower(trim(airport_code)) <> ''
) WHERE rn = 1
"""

ENRICHED_FACT_SQL = f"""
WITH ev AS ({FLIGHT_EVENTS_SQL}), wh AS ({WEATHER_HOURLY_SQL})
SELECT ev.direction, ev.flight_iata, ev.airport_code, ev.origin, ev.destination, ev.scheduled_time,
       ev.delay_minutes,
       strftime(ev.scheduled_time, '%Y-%m-%d %H:00') AS timestamp_hour,
       coalesce(wh.condition, 'unknown') AS weather_condition,
       coalesce(ev.delay_minutes >= 15 AND coalesce(wh.condition, 'unknown') IN ('fog', 'wind', 'rain', 'storm'),
                false) AS is_weather_delay,
       CASE WHEN ev.delay_minutes >= 120 THEN 'severe' WHEN ev.delay_minutes >= 45 THEN 'moderate'
            WHEN ev.delay_minutes >= 15 THEN 'minor' ELSE 'none' END AS delay_category
FROM ev LEFT JOIN wh
  ON ev.airport_code = wh.airport_code AND CAST(ev.scheduled_time AS DATE) = wh.obs_date
 AND hour(ev.scheduled_time) = wh.obs_hour
"""

ARRIVAL_FACT_SQL = f"""
SELECT codeshared.airline.iataCode AS codeshared_airline_iatacode,
       codeshared.flight.iataNumber AS codeshared_flight_iatanumber,
       flight.iataNumber AS flight_iatanumber,
       {event_time_sql('arrival.actualTime')} AS arrival_actualtime,
       {event_time_sql('arrival.estimatedTime')} AS arrival_estimatedtime,
       arrival.gate AS arrival_gate,
       arrival.iataCode AS arrivalairport_iatacode,
       arrival.estimatedRunway AS arrival_estimatedrunway,
       arrival.actualRunway AS arrival_actualrunway,
       CAST(arrival.delay AS BIGINT) AS arrival_delay,
       {event_time_sql('arrival.scheduledTime')} AS arrival_scheduledtime,
       'arrival' AS type
FROM flight_records WHERE type = 'arrival' AND status = 'landed'
"""

DEPARTURE_FACT_SQL = f"""
SELECT codeshared.airline.iataCode AS codeshared_airline_iatacode,
       codeshared.flight.iataNumber AS codeshared_flight_iatanumber,
       flight.iataNumber AS flight_iatanumber,
       {event_time_sql('departure.actualTime')} AS departure_actualtime,
       {event_time_sql('departure.estimatedTime')} AS departure_estimatedtime,
       {event_time_sql('departure.scheduledTime')} AS departure_scheduledtime,
       departure.gate AS departure_gate,
       departure.iataCode AS departureairport_iatacode,
       departure.estimatedRunway AS departure_estimatedrunway,
       departure.actualRunway AS departure_actualrunway,
       CAST(departure.delay AS BIGINT) AS departure_delay
FROM flight_records WHERE type = 'departure' AND status = 'active'
"""


def with_events(select: str) -> str:
    """A statement over the flight events, named ``ev``."""
    return f"WITH ev AS ({FLIGHT_EVENTS_SQL}) {select}"


def with_enriched(select: str) -> str:
    """A statement over the weather-enriched fact, named ``fact``."""
    return f"WITH fact AS ({ENRICHED_FACT_SQL}) {select}"
