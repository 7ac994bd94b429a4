"""Backfill a stream's output tables by replaying historical data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitledger.sources.writes import APPEND, commit_write
from kitledger.streaming.runner import await_queries

DEFAULT_SLICES = 2


def split_into_slices(
    df: DataFrame, order_col: str, num_slices: int
) -> list[DataFrame]:
    """Split `df` into consecutive equal-width ranges of an ID or date column. Equal values share a slice."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [df] * num_slices
    remaining_df, slices = df, []
    for index in range(1, num_slices):
        upper_bound = min_value + (max_value - min_value) * index // num_slices
        slices.append(remaining_df.filter(F.col(order_col) <= upper_bound))
        remaining_df = df.filter(F.col(order_col) > upper_bound)
    return [*slices, remaining_df]


def replay(
    history_by_inbox: Mapping[str, DataFrame],
    order_col: str,
    start_stream: Callable[[], Sequence[StreamingQuery]],
    num_slices: int = DEFAULT_SLICES,
) -> None:
    """Write each DataFrame to its inbox in slices ordered by `order_col`, running the stream after each slice.

    A stored table's files are unordered, so they cannot be streamed directly. Each run resumes from the
    previous run's checkpoint, and slices already committed to an inbox are skipped.
    """
    slices_by_inbox = {
        inbox: split_into_slices(df, order_col, num_slices)
        for inbox, df in history_by_inbox.items()
    }
    for index in range(num_slices):
        for inbox, slices in slices_by_inbox.items():
            slice_df = slices[index]
            commit_write(
                slice_df.sparkSession,
                slice_df.write.format("parquet"),
                inbox,
                APPEND,
                label=f"slice-{index}",
            )
        await_queries(start_stream())
