"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitledger.operators.keys import join_null_safe
from kitledger.scratch import checkpoint

# Buckets decimal(10,2) into at most 100,000 bands on either side of zero, each with at most 100,000 distinct values.
BAND_WIDTH = 1_000


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Return the row count `n` and any `measures` per group and distinct value, checkpointed for reuse."""
    return checkpoint(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"), *measures)
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Return the value at ascending rank `ceil(rows * cut / parts)` per group and `cut` from 1 to `parts - 1`.

    `counts` is the `value_counts` of non-null values, which are bucketed into bands. Cumulative band counts locate
    the band containing each rank, and only that band is searched, so no task ever sorts all rows of a group.
    """
    counts = counts.withColumn("band", F.floor(F.col(value_col) / BAND_WIDTH))
    group_window = Window.partitionBy(*group_cols)
    bands = (
        counts.groupBy(*group_cols, "band")
        .agg(F.sum("n").alias("in_band"))
        .withColumn(
            "below",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("in_group", F.sum("in_band").over(group_window))
    )
    target_ranks = (
        bands.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .withColumn(
            "rank",
            F.expr(f"(in_group * cut + {parts - 1}) div {parts}") - F.col("below"),
        )
        .filter(F.col("rank").between(1, F.col("in_band")))
        .select(*group_cols, "band", "cut", "rank")
    )
    running_window = (
        Window.partitionBy(*group_cols, "cut")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(counts, target_ranks, [*group_cols, "band"])
        .withColumn("reached", F.sum("n").over(running_window))
        .filter(
            F.col("rank").between(F.col("reached") - F.col("n") + 1, F.col("reached"))
        )
        .select(*group_cols, "cut", value_col)
    )


def exact_median(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the lower median of each group, without interpolation. Groups with no values are omitted."""
    return exact_quantiles(counts, group_cols, value_col, parts=2).select(
        *group_cols, F.col(value_col).alias(output_col)
    )
