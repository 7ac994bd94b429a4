"""Row numbers and running aggregates over ordered rows, without a single-partition sort.

Rows are range-partitioned into partitions of roughly equal size. Each partition is processed independently,
and only one summary per partition is carried forward to later partitions. The ordering must have no ties.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitledger.operators.keys import join_null_safe
from kitledger.scratch import checkpoint

PARTITION_ID_COLUMN = "_slice"
POSITION_COLUMN = "_position"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`. Bounds are sampled, so checkpoint to keep them the same for every consumer."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    return checkpoint(
        sorted_df.withColumns(
            {PARTITION_ID_COLUMN: F.spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of `amount` over all preceding partitions, and the grand total."""
    sums = dict(partitioned.groupBy(PARTITION_ID_COLUMN).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (sums.get(index, 0) for index in range(max(sums, default=0) + 1)), initial=0
        )
    )
    return (
        F.get(
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"),
            F.col(PARTITION_ID_COLUMN),
        ),
        offsets[-1],
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, ordered by `order_by`."""
    partitioned = _range_partition(df, order_by)
    offset, _ = _compute_partition_offsets(partitioned, F.lit(1))
    return partitioned.withColumn(
        output_col, offset + F.col(POSITION_COLUMN) + (after + 1)
    ).drop(PARTITION_ID_COLUMN, POSITION_COLUMN)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based row number (`place`), and the `running_total` and `grand_total` of an integer column."""
    partitioned = _range_partition(df, order_by)
    row_offset, _ = _compute_partition_offsets(partitioned, F.lit(1))
    amount_offset, grand_total = _compute_partition_offsets(
        partitioned, F.col(amount_col)
    )
    running_window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (row_offset + F.col(POSITION_COLUMN) + 1).alias("place"),
        (amount_offset + F.sum(amount_col).over(running_window)).alias("running_total"),
        F.lit(grand_total).cast("bigint").alias("grand_total"),
    )


@dataclass(frozen=True)
class Lookback:
    """An aggregate over preceding rows that can be computed per partition and then merged."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _position_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col(POSITION_COLUMN))


def earliest(value: Column) -> Lookback:
    """Return a lookback for the first non-null `value`."""
    return Lookback(
        value,
        over_window=lambda col: F.first(col, ignorenulls=True),
        over_slice=lambda col: F.min_by(col, _position_if_not_null(col)),
        combine=F.coalesce,
    )


def last_non_null(value: Column) -> Lookback:
    """Return a lookback for the last non-null `value`."""
    return Lookback(
        value,
        over_window=lambda col: F.last(col, ignorenulls=True),
        over_slice=lambda col: F.max_by(col, _position_if_not_null(col)),
        combine=lambda previous, current: F.coalesce(current, previous),
    )


def row_count() -> Lookback:
    """Return a lookback that counts preceding rows."""
    return Lookback(
        F.lit(1),
        over_window=F.sum,
        over_slice=F.sum,
        combine=lambda previous, current: F.zeroifnull(previous)
        + F.zeroifnull(current),
    )


def with_lookbacks(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **lookbacks: Lookback
) -> DataFrame:
    """Add one column per lookback, aggregated over the preceding rows with the same key.

    A plain window would sort all rows of a key in one task. Here a hot key can span many partitions.
    """
    partitioned = _range_partition(df, [key, *order_by])
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(key).orderBy(PARTITION_ID_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(key, PARTITION_ID_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(*frame)
    )

    summaries = partitioned.groupBy(key, PARTITION_ID_COLUMN).agg(
        *[spec.over_slice(spec.value).alias(name) for name, spec in lookbacks.items()]
    )
    carry_cols = [
        spec.over_window(F.col(name)).over(preceding_partitions).alias(name)
        for name, spec in lookbacks.items()
    ]
    # Only a partition's first key can continue from earlier partitions, so this has at most one row per partition.
    carry_df = summaries.select(
        key,
        PARTITION_ID_COLUMN,
        F.when(
            F.count("*").over(preceding_partitions) > 0, F.struct(*carry_cols)
        ).alias("_carried"),
    ).filter(F.isnotnull("_carried"))

    return join_null_safe(
        partitioned, F.broadcast(carry_df), [key, PARTITION_ID_COLUMN], "left"
    ).select(
        *df.columns,
        *[
            spec.combine(
                F.col(f"_carried.{name}"),
                spec.over_window(spec.value).over(preceding_rows),
            ).alias(name)
            for name, spec in lookbacks.items()
        ],
    )
