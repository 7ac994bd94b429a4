"""Date windows for fetching and loading orders in batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import WINDOW_DAYS


def build_weekly_windows(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Return consecutive 7-day windows (batch_start, batch_end), capped at `last_day`. An empty range has no rows."""
    num_days = max((last_day - first_day).days + 1, 0)
    start = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    end = F.least(F.date_add(start, WINDOW_DAYS - 1), F.lit(last_day))
    return spark.range(0, num_days, WINDOW_DAYS).select(
        start.alias("batch_start"), end.alias("batch_end")
    )
