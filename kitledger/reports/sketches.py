"""Approximate reports that use fixed-size sketches to avoid shuffling every customer or kit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day, utc_month, utc_year
from kitledger.operators.lines import stored_orders
from kitledger.scratch import materialize
from kitledger.sources.datasets import read_order_lines

# 2^14 registers take 8 KB and give a standard error below 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 30

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a quantile is about 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000

# Tracking this many items keeps the count error below 0.15% of all lines. A 0.75% threshold therefore
# reports every value with a share of at least 1% and none below 0.5%.
MAX_TRACKED_ITEMS = 2_000
HEAVY_HITTER_MIN_SHARE = 0.0075
MAX_HEAVY_HITTERS = 200
HEAVY_HITTER_COLUMNS = ("kit_sku", "customer_id")


def build_daily_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Return each day's exact line count and a HyperLogLog `sketch` of its buyers."""
    return lines.groupBy(utc_day("order_date").alias("order_day")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def _estimate_distinct_buyers(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct buyers in an inclusive date range without scanning the order lines."""
    sketches_in_range = sketches.filter(
        F.col("order_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(_estimate_distinct_buyers(F.col("sketch"))).first()[0]


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyers for each day with sales.

    Windows are partitioned by year. Each partition also includes the last days of the previous year for the
    trailing window, and all earlier days merged into one sketch for the cumulative estimate.
    """
    day, year = F.col("order_day"), F.col("year")
    years = sketches.agg(F.collect_set(F.year(day))).first()[0]
    lookback_start = F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), TRAILING_DAYS)
    by_year = (
        sketches.withColumn("year", F.explode(F.lit(years).cast("array<int>")))
        .filter(year >= F.year(day))
        .groupBy("year", F.greatest(day, lookback_start).alias("order_day"))
        .agg(F.sum("lines").alias("lines"), F.hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_window = Window.partitionBy("year").orderBy(F.unix_date(day))
    trailing_window = cumulative_window.rangeBetween(1 - TRAILING_DAYS, 0)
    estimates = by_year.withColumns(
        {
            "buyers_1d": F.hll_sketch_estimate("sketch"),
            "buyers_30d": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ),
            "buyers_to_date": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    )
    return estimates.filter(F.year(day) == year).drop("year", "sketch")


def estimate_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order totals per month and payment method, within 0.5% rank error."""
    quantiles = (
        stored_orders(lines, "order_date", "payment_method", "total_value")
        .groupBy(utc_month("order_date").alias("order_month"), "payment_method")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx(
                "total_value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("values"),
        )
    )
    return quantiles.withColumns(
        {name: F.get("values", index) for index, name in enumerate(QUANTILES)}
    ).drop("values")


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Find the kits and customers on about 1% or more of each year's lines, in a single pass with fixed memory."""
    top_k_aggs = [
        F.expr(
            f"approx_top_k(CAST({name} AS STRING), {MAX_HEAVY_HITTERS}, {MAX_TRACKED_ITEMS})"
        ).alias(name)
        for name in HEAVY_HITTER_COLUMNS
    ]
    by_year = lines.groupBy(utc_year("order_date").alias("order_year")).agg(
        F.count("*").alias("year_lines"), *top_k_aggs
    )
    return (
        by_year.unpivot(
            ["order_year", "year_lines"],
            list(HEAVY_HITTER_COLUMNS),
            "column_name",
            "top",
        )
        .select(
            "order_year",
            "column_name",
            F.inline("top").alias("key_value", "estimated_lines"),
            "year_lines",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_lines") >= HEAVY_HITTER_MIN_SHARE * F.col("year_lines"))
        )
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one buyer sketch per day and estimate the active buyers from the written sketches."""
    return estimate_active_buyers(
        materialize(
            build_daily_buyer_sketches(read_order_lines(spark, data_dir)), output_dir
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value quantiles per month and payment method."""
    return estimate_value_quantiles(read_order_lines(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent kits and customers in each year's order lines."""
    return find_heavy_hitters(read_order_lines(spark, data_dir))
