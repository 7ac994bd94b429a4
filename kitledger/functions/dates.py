"""Date arithmetic. Day, week, month and year boundaries are in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
WINDOW_DAYS = 7


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_day(timestamp))


def utc_midnight(day: date) -> Column:
    """Return the start of `day` as a constant timestamp, which allows Parquet predicate pushdown."""
    return F.lit(f"{day.isoformat()} 00:00:00 UTC").cast("timestamp")


def day_before(day: Column | str) -> Column:
    """Return the previous day: the last complete day, which a run on `day` loads."""
    return F.date_sub(day, 1)


def window_start(day: Column, first_day: date) -> Column:
    """Return the start date of the weekly window containing `day`, with windows aligned to `first_day`."""
    return F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(first_day)), F.lit(WINDOW_DAYS))
    )


def window_label(
    start: Column | str = "batch_start", end: Column | str = "batch_end"
) -> Column:
    """Format a window's label for file names and reports, such as `2024-03-04_to_2024-03-10`."""
    return F.concat_ws("_to_", start, end)
