"""Calendar attributes of a date, independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, get, lit, month, quarter, weekday, year

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def quarter_label(day: Column) -> Column:
    """Return the date's quarter label, such as `2025-Q3`."""
    return concat(year(day), lit("-Q"), quarter(day))


def is_weekend(day: Column) -> Column:
    return weekday(day) >= WEEKDAYS.index("Saturday")


def date_parts(day: Column) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "year": year(day),
        "month": month(day),
        "day": F.day(day),
        "day_of_week": get(lit(WEEKDAYS), weekday(day)),
        "is_weekend": is_weekend(day),
        "quarter": quarter(day),
    }
