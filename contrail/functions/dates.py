"""Parsing of the hand-edited date texts in the control file of requested ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms, tried in this order: (shape of the text, Spark pattern).
# Year-month-day with '-', month/day/year, month-day-year, year/month/day;
# four-digit year, one- or two-digit month and day, no blanks.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)

BAD_FORMAT_MESSAGE = "Date '{}' does not match any recognized format."
START_TOO_OLD = "Start date is more than 1 year ago."
END_TOO_OLD = "End date is more than 1 year ago."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_multi(c: Column | str) -> Column:
    """The date of the first accepted form whose shape the text has; NULL if none gives a real date.

    Shapes are mutually exclusive, so the first fitting form decides: a text shaped like
    ``2/30/2024`` does not fall through to another form.
    """
    s = _col(c)
    expr = F.lit(None).cast("date")
    for shape, pattern in reversed(DATE_FORMS):
        expr = F.when(s.rlike(shape), F.try_to_date(s, pattern)).otherwise(expr)
    return expr


def lookback_cutoff(as_of: Column, years: int = 1) -> Column:
    """``as_of`` minus whole calendar years, keeping the time of day."""
    return as_of - F.make_ym_interval(F.lit(years), F.lit(0))


def within_lookback(day: Column | str, cutoff: Column) -> Column:
    """True when midnight of ``day`` is not before the cutoff time."""
    return _col(day).cast("timestamp_ntz") >= cutoff


def bad_format_error(text: Column | str) -> Column:
    """The error message for a text that is not a date in any accepted form."""
    return F.format_string(BAD_FORMAT_MESSAGE.replace("{}", "%s"), F.coalesce(_col(text), F.lit("")))
