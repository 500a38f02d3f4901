"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    try_element_at,
    unix_date,
    unix_seconds,
    weekday,
    year,
)

from tillbook.functions.parsing import read_second_of_day

SECONDS_PER_DAY = 86_400


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of the month, the key used to group and store months."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM. Formatting is slow, so apply it after aggregating."""
    return date_format(date, "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Return months since January of year 0, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def weekday_name(day_of_week: Column | str) -> Column:
    """Return the English name for a day-of-week number (1 = Sunday)."""
    names = [
        "Sunday",
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
    ]
    return try_element_at(lit(names), day_of_week)


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of the start of the date in UTC."""
    return timestamp_seconds(_epoch_second(date))


def utc_timestamp(date: Column | str, time_col: str) -> Column:
    """Combine a date and time into a UTC timestamp; null for a null date or unparseable time."""
    return timestamp_seconds(_epoch_second(date) + read_second_of_day(time_col))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _epoch_second(date: Column | str) -> Column:
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY
