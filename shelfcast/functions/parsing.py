"""Lenient parsers for raw input values. Unparseable values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import nan_to_null

# Supported timestamp formats: ISO (year first, optional time of day) and US (month first).
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?\z"
US_TIMESTAMP_PATTERN = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) (\d{1,2}:\d{2})\z"

# The Excel serial date epoch, and the serial dates of 0001-01-01 and 10000-01-01.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = (-693_593, 2_958_466)

SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse a string as `timestamp_ntz`. Date-only values default to midnight."""
    text = F.trim(text)
    normalized = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(US_TIMESTAMP_PATTERN),
        F.regexp_replace(text, US_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    )
    return normalized.try_cast("timestamp_ntz")


def serial_to_timestamp(serial_date: Column) -> Column:
    """Convert an Excel serial date to `timestamp_ntz`, rounded to the nearest second."""
    lower, upper = (day * SECONDS_PER_DAY for day in SERIAL_RANGE)
    seconds = F.rint(serial_date * SECONDS_PER_DAY)
    elapsed = F.expr("INTERVAL '1' SECOND") * F.when(
        (seconds >= lower) & (seconds < upper), seconds
    )
    return F.lit(SERIAL_EPOCH).cast("timestamp_ntz") + elapsed


def number_to_id(number: Column) -> Column:
    """Format a floating-point ID as a string, with no decimals or exponent for whole numbers."""
    number = nan_to_null(number.cast("double"))
    digits = F.coalesce(
        number.try_cast("long").cast("string"), F.format_string("%.0f", number)
    )
    return F.when(number == F.rint(number), digits).otherwise(number.cast("string"))
