"""Column functions for the time and code texts found in raw flight records.

Flight boards send local, zoneless times as text such as ``2024-01-05t09:30:00.000``.
All parsing here stays inside Spark's expression engine (no Python UDFs), so it
is whole-stage code-generated and runs on executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an event time once the separator is fixed: date, 'T', time, milliseconds.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_time_separator(c: Column | str) -> Column:
    """Replace every lower-case ``t`` with ``T`` (the API's separator is lower case)."""
    return F.translate(_col(c), "t", "T")


def parse_event_time(c: Column | str) -> Column:
    """Parse an event time text into ``timestamp_ntz``.

    Only text reading exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` (after the separator fix)
    as a real date and time parses; bare dates, ``TBD``, all-zero and empty texts
    give NULL. Zoneless storage avoids daylight-saving shifts of local times.
    """
    s = fix_time_separator(c)
    return F.when(s.rlike(EVENT_TIME_SHAPE), s.try_cast("timestamp_ntz"))


def normalize_code(c: Column | str) -> Column:
    """Airport codes and status words compared across feeds: lower case, no surrounding blanks."""
    return F.lower(F.trim(_col(c)))


def normalize_airport(c: Column | str) -> Column:
    """Airport codes of weather and flight feeds made comparable (lower case, no surrounding blanks)."""
    return normalize_code(c)


def to_day(c: Column | str) -> Column:
    """Date text ``yyyy-MM-dd`` as a date when it is a real date, else NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), s.try_cast("date"))


def hour_bucket(ts: Column | str) -> Column:
    """The ``timestamp_hour`` text of a time: its date and hour as ``yyyy-MM-dd HH:00``."""
    t = _col(ts)
    # Built from fields: formatting a zoneless time would shift the hours that a clock change skips.
    return F.concat(F.to_date(t).cast("string"), F.lit(" "), F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":00"))


def floor_to_hour(ts: Column | str) -> Column:
    """Floor a zoneless timestamp to its hour, staying zoneless.

    ``date_trunc`` would turn ``timestamp_ntz`` into a session-zoned timestamp, so the
    hour is rebuilt from the date and hour fields instead.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hour_number(ts: Column | str) -> Column:
    """Hours since 1970 of a zoneless time, so that neighbouring hours differ by one across midnight too."""
    return F.unix_date(F.to_date(_col(ts))) * 24 + F.hour(_col(ts))


def month_text(c: Column | str) -> Column:
    """Calendar month of a date or time as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")
