"""Weather and delay classification columns used by the enriched fact and its reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conditions that count as adverse weather for delay attribution.
ADVERSE_CONDITIONS = ("fog", "wind", "rain", "storm")

# A flight counts as delayed from this many minutes on.
DELAYED_MINUTES = 15

# Lower bounds, in minutes, of the delay categories minor, moderate and severe.
DELAY_CATEGORY_BOUNDS = (("minor", 15), ("moderate", 45), ("severe", 120))

# Daily thresholds: precipitation in mm, wind speed in km/h.
STORM_PRECIPITATION_MM = 10.0
RAIN_PRECIPITATION_MM = 2.5
WIND_SPEED_KMH = 30.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delayed(minutes: Column | str, threshold: int = DELAYED_MINUTES) -> Column:
    """True when the delay reaches the threshold; NULL delays are not delayed."""
    return F.coalesce(_col(minutes) >= threshold, F.lit(False))


def is_adverse(condition: Column | str, adverse=ADVERSE_CONDITIONS) -> Column:
    """True for an adverse condition label, false otherwise (also for NULL)."""
    return F.coalesce(_col(condition).isin(*adverse), F.lit(False))


def is_weather_delay(minutes: Column | str, condition: Column | str,
                     threshold: int = DELAYED_MINUTES, adverse=ADVERSE_CONDITIONS) -> Column:
    """Delayed while the weather at the airport and hour was adverse."""
    return is_delayed(minutes, threshold) & is_adverse(condition, adverse)


def delay_category(minutes: Column | str, bounds=DELAY_CATEGORY_BOUNDS) -> Column:
    """``none``, ``minor``, ``moderate`` or ``severe``; a NULL delay is ``none``."""
    m = _col(minutes)
    expr = F.lit("none")
    for name, lower in bounds:
        expr = F.when(m >= lower, F.lit(name)).otherwise(expr)
    return expr


def condition_label(tag: Column | str) -> Column:
    """Normalize a raw condition tag: lower case, no surrounding blanks."""
    return F.lower(F.trim(_col(tag)))


def daily_condition(precipitation: Column | str, wind: Column | str) -> Column:
    """Label a day from its measures.

    ``unknown`` when both measures are missing (NULL or NaN); otherwise storm, rain, wind
    or clear by fixed thresholds. A missing measure fails every comparison.
    """
    p = _col(precipitation)
    w = _col(wind)
    p_ok = p.isNotNull() & ~F.isnan(p)
    w_ok = w.isNotNull() & ~F.isnan(w)
    return (
        F.when(~p_ok & ~w_ok, F.lit("unknown"))
        .when(p_ok & w_ok & (p >= STORM_PRECIPITATION_MM) & (w >= WIND_SPEED_KMH), F.lit("storm"))
        .when(p_ok & (p >= RAIN_PRECIPITATION_MM), F.lit("rain"))
        .when(w_ok & (w >= WIND_SPEED_KMH), F.lit("wind"))
        .otherwise(F.lit("clear"))
    )


def explode_observations(c: Column | str) -> Column:
    """One row per element of an observation array; an empty or NULL array gives no row."""
    return F.explode(_col(c))
