"""Streaming jobs over raw order pages: order loading and fetch completion tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitledger.operators.fetches import PAGE_KEY, fetch_status, page_answers
from kitledger.operators.pages import created_in_window, decode_pages, is_paid
from kitledger.operators.skew import salted_join, repartition_small_scan
from kitledger.plans.loading import LoadOptions, load_pages
from kitledger.plans.order_loads import with_customer_details
from kitledger.schemas import BIGINT, INT, ORDER_LINES, ORDER_PAGES, TIME, columns
from kitledger.scratch import checkpoint, new_scratch_path
from kitledger.sources.datasets import read_table
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse
from kitledger.streaming.replay import replay
from kitledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox_stream,
    start,
)

FETCH_STATUS_SCHEMA = columns(
    fetch_id=BIGINT,
    landings=BIGINT,
    total_pages=INT,
    missing_pages=INT,
    completed_at=TIME,
    orders=BIGINT,
)


def start_order_load(
    warehouse: Warehouse,
    inbox: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    source_zone: str = "UTC",
) -> list[StreamingQuery]:
    """Load paid orders from incoming pages. Batch windows must arrive complete and in date order.

    The warehouse is the only state: lines are deduplicated against it, however late a duplicate arrives.
    Apart from the IDs, the resulting tables do not depend on how many windows a micro-batch contains.
    """

    def load_batch(pages_df: DataFrame, label: str) -> None:
        options = LoadOptions(
            source_zone=source_zone, window_by_window=True, label=label
        )
        order_filter = is_paid() & created_in_window()
        load_pages(
            warehouse,
            repartition_small_scan(pages_df, "page_id"),
            order_filter,
            F.col("batch_start"),
            options,
        )

    page_stream = read_inbox_stream(warehouse.spark, inbox, ORDER_PAGES, trigger)
    return [start(page_stream, load_batch, f"{warehouse.root}/checkpoints/order_load")]


def fetch_status_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(spark, f"{base_dir}/fetch_status", FETCH_STATUS_SCHEMA, ("fetch_id",))


def start_fetch_tracking(
    spark: SparkSession,
    inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Track each fetch's missing page count and completion time. Pages may arrive in any order.

    State is one small row per page rather than a list per fetch, so a fetch may have any number of pages.
    """
    response_stream = page_answers(
        decode_pages(read_inbox_stream(spark, inbox, ORDER_PAGES, trigger))
    )
    response_table = Table(
        spark, f"{base_dir}/page_answers", response_stream.schema, tuple(PAGE_KEY)
    )

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        updates_df = checkpoint(updates_df)
        response_table.upsert(updates_df, label)
        fetch_ids_df = updates_df.select("fetch_id")
        candidate_pages_df = response_table.matching(fetch_ids_df)
        pages_df = salted_join(
            candidate_pages_df,
            fetch_ids_df.distinct(),
            "fetch_id",
            "left_semi",
            spread_by=["page"],
        )
        fetch_status_table(spark, base_dir).upsert(
            fetch_status(checkpoint(pages_df)), label
        )

    return [
        start(
            response_stream,
            upsert_batch,
            f"{base_dir}/checkpoints/fetch_status",
            "update",
        )
    ]


def incremental_orders_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw order pages into the warehouse and return the appended lines with customer details."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    inbox = f"{warehouse.root}/inbox"
    history_by_inbox = {inbox: read_table(spark, data_dir, "order_pages")}
    start_version = warehouse.orders.version()
    replay(history_by_inbox, "batch_start", lambda: start_order_load(warehouse, inbox))
    new_lines_df = warehouse.orders.appended(start_version).select(*ORDER_LINES.names)
    return with_customer_details(new_lines_df, warehouse, "cpf", "email")


def stream_fetch_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw order pages and return the completion status of each fetch."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    inbox = f"{base_dir}/inbox"
    history_by_inbox = {inbox: read_table(spark, data_dir, "order_pages")}
    replay(
        history_by_inbox,
        "page_id",
        lambda: start_fetch_tracking(spark, inbox, base_dir),
    )
    return fetch_status_table(spark, base_dir).read()
