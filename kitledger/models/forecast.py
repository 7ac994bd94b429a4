"""Weekly demand forecast per unit product, used for purchasing."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import FORECAST_START
from kitledger.functions.dates import utc_day
from kitledger.functions.measures import total
from kitledger.operators.lines import distinct_lines
from kitledger.operators.products import expand_sales_to_products
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines, read_table

HORIZON_WEEKS = 8

# Hyperparameter grid: the smoothing half-life in weeks, and a multiplier for the shop's growth.
HALF_LIVES = (13, 4, 26, 52)
GROWTH_FACTORS = (1.0, 0.8, 1.2, 1.5)


def _smoothed_rate(half_life: int, before_week: int) -> Column:
    """Return exponentially smoothed units per week. Weeks without sales count as 0 and need no rows."""
    decay = 0.5 ** (1 / half_life)
    age = before_week - 1 - F.col("week")
    return total(F.when(age >= 0, F.col("units") * F.pow(F.lit(decay), age))) * (
        1 - decay
    )


def _sum_units_between(first_week: int, last_week: int) -> Column:
    return total(F.when(F.col("week").between(first_week, last_week), F.col("units")))


def forecast_demand(
    lines: DataFrame, kit_contents: DataFrame, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual weekly units for the eight weeks from `start`, per product sold before it.

    Each candidate model is backtested on the last eight weeks before `start`, using only earlier weeks as input.
    The model with the lowest total absolute error across all products produces the forecast.
    """
    week = F.floor(F.datediff(utc_day("order_date"), F.lit(start)) / 7).alias("week")
    sales = distinct_lines(lines, "order_date", "kit_sku", "quantity")
    weekly_kit_sales = sales.groupBy("kit_sku", week).agg(
        F.sum("quantity").alias("quantity")
    )
    demand = expand_sales_to_products(weekly_kit_sales, kit_contents).filter(
        F.isnotnull("product_sku")
    )
    product_stats = demand.groupBy("product_sku").agg(
        F.min("week").alias("first_week"),
        _sum_units_between(-HORIZON_WEEKS, -1).alias("trial_units"),
        F.array(
            *[_sum_units_between(offset, offset) for offset in range(HORIZON_WEEKS)]
        ).alias("actuals"),
        *[
            _smoothed_rate(half_life, -HORIZON_WEEKS).alias(f"trial_rate_{half_life}")
            for half_life in HALF_LIVES
        ],
        *[
            _smoothed_rate(half_life, 0).alias(f"rate_{half_life}")
            for half_life in HALF_LIVES
        ],
    )
    products = checkpoint(product_stats.filter(F.col("first_week") < 0))

    param_grid = list(product(HALF_LIVES, GROWTH_FACTORS))
    residuals = [
        F.col(f"trial_rate_{hl}") * factor * HORIZON_WEEKS - F.col("trial_units")
        for hl, factor in param_grid
    ]
    errors = products.agg(
        F.array(*[total(F.abs(residual)) for residual in residuals])
    ).first()[0]
    half_life, growth = param_grid[errors.index(min(errors))]

    product_weeks = products.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    )
    return product_weeks.select(
        "product_sku",
        F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
        "actual_units",
        F.greatest(F.col(f"rate_{half_life}") * growth, F.lit(0.0)).alias(
            "forecast_units"
        ),
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast each unit product's weekly demand for the eight weeks starting on `cutoff`, a Monday."""
    return forecast_demand(
        read_order_lines(spark, data_dir),
        read_table(spark, data_dir, "wh_kits_content"),
        cutoff,
    )
