"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_name(day: Column | str) -> Column:
    """Return the English name of the weekday."""
    return F.get(F.array(*map(F.lit, DAY_NAMES)), F.weekday(day))


def is_sunday(day: Column | str) -> Column:
    """Return true for Sundays, and false for other days and null dates."""
    return F.weekday(day).eqNullSafe(DAY_NAMES.index("Sunday"))


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))
