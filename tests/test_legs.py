"""Operated flights and connections on a few flights made up for the test."""

from __future__ import annotations

import datetime as dt

from contrail.operators.comparisons import delay_weather_correlation
from contrail.operators.legs import flight_legs, missed_connections

EVENT = ("direction string, flight_iata string, codeshared_flight_iatanumber string, origin string, destination string, "
         "departure_date date, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_minutes int")
LEG = ("operating_flight string, origin string, destination string, scheduled_departure timestamp_ntz, "
       "actual_departure timestamp_ntz, scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz")
HOUR = "airport_code string, obs_date date, obs_hour int, condition string"
DAY = dt.date(2024, 3, 1)


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def test_codeshares_and_boards_become_one_flight(spark):
    events = spark.createDataFrame([
        ("departure", "ZZ9", "AA1", "osl", "ams", DAY, at(9), None, 99),
        ("departure", "AA1", None, "osl", "ams", DAY, at(9), at(9, 20), 20),
        ("arrival", "ZZ9", "AA1", "osl", "ams", DAY, at(11), at(11, 5), 5),
        ("arrival", "BB2", "AA1", "osl", "ams", DAY, at(11), None, None),
        ("arrival", None, None, "osl", "ams", DAY, at(11), None, None),
    ], EVENT)
    assert [tuple(row) for row in flight_legs(events).collect()] == [
        ("AA1", "osl", "ams", DAY, "both", 2, at(9), at(9, 20), 20, at(11), None, None)]


def test_connections_reach_across_midnight_and_end_at_the_longest_wait(spark):
    legs = spark.createDataFrame([
        ("IN1", "osl", "ams", at(20), at(20), at(22), at(23)),
        ("TOO_SOON", "ams", "jfk", at(22, 44), at(23, 59), None, None),
        ("MISSED", "ams", "jfk", at(22, 45), at(23, 44), None, None),
        ("REACHED", "ams", "jfk", at(26), at(26), None, None),
        ("TOO_LATE", "ams", "jfk", at(26, 1), at(26, 1), None, None),
        ("BACK", "ams", "osl", at(24), at(24), None, None),
        ("NEVER_LEFT", "ams", "jfk", at(24), None, None, None),
    ], LEG)
    fog = spark.createDataFrame([("ams", DAY, 22, "fog")], HOUR)
    assert [tuple(row) for row in missed_connections(legs, fog).collect()] == [("osl", "ams", "jfk", 2, 1, 1, 50.0)]
    assert [row.missed_in_weather for row in missed_connections(legs, fog.limit(0)).collect()] == [0]


def test_correlation_follows_values_and_ranks(spark):
    """Delays that grow with the wind, ever faster: ranks agree fully, values less so. Humidity never changes."""
    events = spark.createDataFrame([("departure", "osl", at(n), n ** 4) for n in range(6)] + [("departure", "osl", at(30), 9)],
                                   "direction string, airport_code string, scheduled_time timestamp_ntz, delay_minutes int")
    hours = spark.createDataFrame([("osl", DAY, n, None, float(n), 50.0, float("nan"), 1.0 if n else float("inf"))
                                   for n in range(6)],
                                  "airport_code string, obs_date date, obs_hour int, temperature double, wind_speed double, "
                                  "humidity double, precipitation_intensity double, visibility double")
    found = {row.measure: row for row in delay_weather_correlation(events, hours).collect()}
    assert set(found) == {"wind_speed", "humidity", "visibility"}
    assert found["wind_speed"].rank_correlation == 1 and 0.8 < found["wind_speed"].correlation < 0.95
    assert (found["humidity"].flights, found["humidity"].correlation, found["humidity"].rank_correlation) == (6, None, None)
    assert found["visibility"].flights == 5
