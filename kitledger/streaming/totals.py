"""Incremental aggregates over the stream of appended order lines. Late lines count toward their order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitledger.functions.dates import utc_day, utc_week
from kitledger.functions.measures import sum_money
from kitledger.operators.keys import filter_new_rows
from kitledger.operators.lines import stored_orders
from kitledger.operators.products import expand_sales_to_products
from kitledger.schemas import (
    BIGINT,
    DAY,
    MONEY,
    MONEY_TOTAL,
    ORDER_LINES,
    TEXT,
    columns,
)
from kitledger.scratch import checkpoint, new_scratch_path
from kitledger.sources.datasets import read_order_lines, read_table
from kitledger.sources.table import Table
from kitledger.streaming.replay import replay
from kitledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_partial_aggregates,
    read_inbox_stream,
    start,
)

DAILY_REVENUE_SCHEMA = columns(
    order_day=DAY,
    payment_method=TEXT,
    orders=BIGINT,
    revenue=MONEY_TOTAL,
    largest_order=MONEY,
)
WEEKLY_DEMAND_SCHEMA = columns(
    week_start=DAY, product_sku=TEXT, units=BIGINT, lines=BIGINT
)

REVENUE_INPUT_COLUMNS = ("order_date", "payment_method", "total_value")
DEMAND_INPUT_COLUMNS = ("order_date", "kit_sku", "quantity")


def daily_revenue_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark,
        f"{base_dir}/daily_revenue",
        DAILY_REVENUE_SCHEMA,
        ("order_day", "payment_method"),
    )


def start_daily_revenue(
    spark: SparkSession,
    inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain order counts and revenue per day and payment method. Lines must arrive in `id` order.

    Only an order's first line is aggregated, so a separate table tracks the order IDs already counted.
    """
    counted_orders_table = Table(
        spark, f"{base_dir}/counted_orders", columns(order_id=BIGINT), ("order_id",)
    )

    def aggregate_batch(lines_df: DataFrame, label: str) -> None:
        orders_df = checkpoint(stored_orders(lines_df, *REVENUE_INPUT_COLUMNS))
        new_orders_df = filter_new_rows(
            orders_df,
            counted_orders_table.matching(orders_df, before=label),
            counted_orders_table.key,
        )
        partials_df = new_orders_df.groupBy(
            utc_day("order_date").alias("order_day"), "payment_method"
        ).agg(
            F.count("*").alias("orders"),
            sum_money("total_value").alias("revenue"),
            F.max("total_value").alias("largest_order"),
        )
        counted_orders_table.append(new_orders_df, label)
        totals_table = daily_revenue_table(spark, base_dir)
        merge_partial_aggregates(
            totals_table,
            partials_df,
            label,
            orders=F.sum,
            revenue=F.sum,
            largest_order=F.max,
        )

    line_stream = read_inbox_stream(spark, inbox, ORDER_LINES, trigger).select(
        "id", "order_id", *REVENUE_INPUT_COLUMNS
    )
    return [
        start(line_stream, aggregate_batch, f"{base_dir}/checkpoints/daily_revenue")
    ]


def weekly_demand_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark,
        f"{base_dir}/weekly_demand",
        WEEKLY_DEMAND_SCHEMA,
        ("week_start", "product_sku"),
    )


def start_weekly_demand(
    kit_contents_df: DataFrame,
    inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain unit and line counts per week and component product. Every line is counted, in any arrival order.

    Lines are pre-aggregated by week and kit before the join to kit contents, so best-selling kits cause no skew.
    """
    spark = kit_contents_df.sparkSession

    def aggregate_batch(lines_df: DataFrame, label: str) -> None:
        kit_sales_df = lines_df.groupBy(
            utc_week("order_date").alias("week_start"), "kit_sku"
        ).agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
        grouped_sales = expand_sales_to_products(kit_sales_df, kit_contents_df).groupBy(
            "week_start", "product_sku"
        )
        partials_df = grouped_sales.agg(
            F.sum("units").alias("units"), F.sum("lines").alias("lines")
        )
        merge_partial_aggregates(
            weekly_demand_table(spark, base_dir),
            partials_df,
            label,
            units=F.sum,
            lines=F.sum,
        )

    line_stream = read_inbox_stream(spark, inbox, ORDER_LINES, trigger).select(
        *DEMAND_INPUT_COLUMNS
    )
    return [
        start(line_stream, aggregate_batch, f"{base_dir}/checkpoints/weekly_demand")
    ]


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order lines and return revenue per day and payment method."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    inbox = f"{base_dir}/inbox"
    history_by_inbox = {
        inbox: read_order_lines(spark, data_dir).select(
            "id", "order_id", *REVENUE_INPUT_COLUMNS
        )
    }
    replay(history_by_inbox, "id", lambda: start_daily_revenue(spark, inbox, base_dir))
    return daily_revenue_table(spark, base_dir).read()


def stream_product_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the order lines and return demand per week and component product."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    inbox = f"{base_dir}/inbox"
    kit_contents_df = read_table(spark, data_dir, "wh_kits_content")
    history_by_inbox = {
        inbox: read_order_lines(spark, data_dir).select("id", *DEMAND_INPUT_COLUMNS)
    }
    replay(
        history_by_inbox,
        "id",
        lambda: start_weekly_demand(kit_contents_df, inbox, base_dir),
    )
    return weekly_demand_table(spark, base_dir).read()
