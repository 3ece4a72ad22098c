"""Calendar fields and elapsed time, independent of the session's time zone and locale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.parsing import SECONDS_PER_DAY

# Weekdays start at Monday = 0. The week is the ISO week, but the year is the calendar year.
CALENDAR_FIELDS: dict[str, Callable[[Column], Column]] = {
    "day_of_week": F.weekday,
    "week_of_year": F.weekofyear,
    "month": F.month,
    "quarter": F.quarter,
    "year": F.year,
    "day_of_month": F.dayofmonth,
    "day_of_year": F.dayofyear,
    "is_weekend": lambda date: (F.weekday(date) >= 5).cast("int"),
    "is_month_start": lambda date: (F.dayofmonth(date) == 1).cast("int"),
    "is_month_end": lambda date: (date == F.last_day(date)).cast("int"),
}

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
SIMPLE_FREQUENCIES = ("hour", "day", "week", "month", "year")
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
FREQUENCIES = (
    *SIMPLE_FREQUENCIES,
    "business_day",
    "weekly",
    *(
        f"{period}_{boundary}"
        for period in PERIOD_MONTHS
        for boundary in ("start", "end")
    ),
)


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return the ten integer calendar features of a date, keyed by name."""
    return {
        name: extractor(date.cast("date"))
        for name, extractor in CALENDAR_FIELDS.items()
    }


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods between two local timestamps, e.g. 1 for 26 hours."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return F.extract(F.lit("DAY"), elapsed).cast("long")


def to_epoch_days(timestamp: Column) -> Column:
    """Convert a timestamp to fractional days since 1970-01-01, as a double."""
    elapsed = timestamp.cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return elapsed.cast("long") / SECONDS_PER_DAY


def to_epoch_hours(timestamp: Column) -> Column:
    """Convert a local timestamp to whole wall-clock hours since 1970-01-01."""
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert a `to_epoch_hours` value to the local timestamp at the start of that hour."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        hours=epoch_hours
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def nth_date_after(
    last_date: Column, step: Column, frequency: str, weekday: str = "sunday"
) -> Column:
    """Return the `step`th date (1-based) strictly after `last_date` at the given frequency.

    Simple frequencies are offsets from `last_date`. The others are anchored to the calendar:
    Monday to Friday, every `weekday`, or the first or last day of each month, quarter or year.
    """
    if frequency not in FREQUENCIES:
        raise ValueError(f"Unknown frequency {frequency!r}; choose from {FREQUENCIES}")
    if weekday not in WEEKDAYS:
        raise ValueError(f"Unknown weekday {weekday!r}; choose from {WEEKDAYS}")
    if frequency in SIMPLE_FREQUENCIES:
        start = last_date.cast("timestamp_ntz") if frequency == "hour" else last_date
        return start + F.make_interval(**{f"{frequency}s": step})
    last_date = last_date.cast("date")
    if frequency == "business_day":
        business_days = F.least(F.weekday(last_date), F.lit(4)) + step
        return F.date_add(
            week_start(last_date),
            (business_days + 2 * F.floor(business_days / 5)).cast("int"),
        )
    if frequency == "weekly":
        return F.date_add(F.next_day(last_date, weekday), 7 * (step - 1))
    period, boundary = frequency.split("_")
    if boundary == "start":
        return F.add_months(F.trunc(last_date, period), PERIOD_MONTHS[period] * step)
    return F.date_sub(
        nth_date_after(F.date_add(last_date, 1), step, f"{period}_start"), 1
    )


def horizon_steps(horizon: int) -> Column:
    """Return an array of forecast steps from 1 to `horizon`, inclusive."""
    if horizon < 1:
        raise ValueError("The horizon must be at least 1")
    return F.sequence(F.lit(1), F.lit(horizon))
