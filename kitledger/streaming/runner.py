"""Helpers for streaming from a directory and writing micro-batches to tables exactly once."""

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kitledger import filesystem
from kitledger.scratch import checkpoint
from kitledger.sources.table import Table
from kitledger.sources.writes import APPEND, list_commits


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process all available files, at once or `files_per_batch` at a time, then stop."""

    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def _committed_files_glob(spark: SparkSession, inbox: str) -> str:
    """Return a glob pattern matching the files delivered to `inbox` so far.

    Among `write=*` directories, only committed appends are included, to avoid duplicates: an aborted write
    is retried under a different name, and a snapshot repeats earlier rows.
    """
    if not filesystem.glob(spark, f"{inbox}/write=*"):
        return inbox
    append_dirs = {
        commit.folder for commit in list_commits(spark, inbox) if commit.kind == APPEND
    }
    paths_by_name = {
        path.rpartition("/")[2]: path
        for path in filesystem.glob(spark, f"{inbox}/[!_.]*")
    }
    included_names = [
        name
        for name, path in paths_by_name.items()
        if path in append_dirs or not name.startswith("write=")
    ]
    return (
        inbox
        + "/{"
        + ",".join(re.sub(r"[][{},*?\\]", r"\\\g<0>", name) for name in included_names)
        + "}"
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Stream the delivered Parquet files under `inbox` recursively, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(
        _committed_files_glob(spark, inbox)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, label)` per micro-batch, resuming from `checkpoint_dir`.

    On restart, Spark replays the unfinished batch with the same label. The label acts as an idempotency
    key, so tables skip writes they have already committed.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(availableNow=True).foreachBatch(process_with_label).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_streams(
    start_streams: Callable[[], Sequence[StreamingQuery]],
    pause_seconds: float | None = None,
) -> None:
    """Run the streams once, or in a loop if `pause_seconds` is set. Each run restarts them to pick up new commits."""
    await_queries(start_streams())
    while pause_seconds is not None:
        time.sleep(pause_seconds)
        await_queries(start_streams())


def merge_partial_aggregates(
    totals_table: Table,
    partials_df: DataFrame,
    label: str,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Merge a batch's partial aggregates into `totals_table` with one function per column, upserting only affected keys."""
    partials_df = checkpoint(partials_df)
    if partials_df.isEmpty():
        return
    combined_df = totals_table.matching(partials_df).withColumn("touched", F.lit(False))
    combined_df = combined_df.unionByName(
        partials_df.withColumn("touched", F.lit(True))
    )
    merged_df = combined_df.groupBy(*totals_table.key).agg(
        F.bool_or("touched").alias("touched"),
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
    )
    totals_table.upsert(merged_df.filter("touched"), label)
