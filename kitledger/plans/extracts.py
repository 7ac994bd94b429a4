"""Jobs that process landed pages without loading the warehouse: reading fetches, staging and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import window_label
from kitledger.functions.readings import read_integer, read_money, parse_timestamp
from kitledger.operators import pages as feed
from kitledger.operators.constraints import cast_columns
from kitledger.operators.fetches import PAGE_KEY, split_fetches_by_completeness
from kitledger.operators.keys import first_per_key
from kitledger.operators.skew import salted_join
from kitledger.rules import LINE_RULES
from kitledger.schemas import (
    BIGINT,
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    QUARANTINED_PAGES,
)
from kitledger.scratch import checkpoint, materialize, new_scratch_path, working_copy
from kitledger.sources import staging
from kitledger.sources.datasets import read_pages
from kitledger.sources.warehouse import quarantine_table


def _get_readable_windows(extracted: DataFrame) -> DataFrame:
    """Return the windows that have a readable page. A window whose pages all failed keeps its existing staged data."""
    return (
        feed.select_extracted_pages(extracted)
        .filter(F.isnull("reason"))
        .select(window_label().alias(staging.WINDOW))
    )


def stage_lines(pages: DataFrame, folder: str) -> DataFrame:
    """Stage the lines of each window's paid orders as CSV in `folder/orders`, and return them.

    Values are cast but not validated, duplicates are kept, and contact details are excluded.
    """
    extracted = materialize(
        cast_columns(
            feed.extract_lines_and_pages(
                pages, feed.is_paid() & feed.created_in_window()
            ),
            LINE_RULES,
        )
    )
    quarantine_table(pages.sparkSession, folder).insert_absent(
        feed.select_unreadable_pages(extracted)
    )
    lines = feed.select_extracted_lines(extracted).select(
        "page_id",
        "order_pos",
        "item_pos",
        window_label().alias(staging.WINDOW),
        *ORDER_FILE_COLUMNS,
    )
    staging.write_windows(
        lines,
        f"{folder}/orders",
        staging.LINE_FILE_SCHEMA.names,
        _get_readable_windows(extracted),
    )
    return lines


def window_customers(lines: DataFrame) -> DataFrame:
    """Deduplicate customers by window and CPF, keeping the first details in feed order. Rows are not validated."""
    candidates = lines.select(
        "batch_start",
        "batch_end",
        F.struct(*feed.FEED_ORDER).alias("seq"),
        *CUSTOMER_FILE_COLUMNS,
    )
    return first_per_key(
        candidates, ["batch_start", "batch_end", "cpf"], ["seq"]
    ).select(window_label().alias(staging.WINDOW), "cpf", "name", "phone", "email")


def stage_customers(pages: DataFrame, folder: str) -> DataFrame:
    """Stage the `window_customers` of the paid lines as CSV in `folder/customers`, and return them."""
    extracted = feed.extract_lines_and_pages(
        pages, feed.is_paid() & feed.created_in_window()
    )
    with working_copy(
        extracted.select(
            *feed.FEED_ORDER,
            "batch_end",
            *CUSTOMER_FILE_COLUMNS,
            feed.PAGE_METADATA_COLUMN,
        )
    ) as projected:
        customers = checkpoint(window_customers(feed.select_extracted_lines(projected)))
        staging.write_windows(
            customers,
            f"{folder}/customers",
            staging.CUSTOMER_FILE_SCHEMA.names,
            _get_readable_windows(projected),
        )
    return customers


def read_fetches(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the orders of all complete fetches, and the incomplete fetches with their `first_failed_page`.

    A fetch yields orders only if all of its expected pages are readable, so a partial window is never loaded as complete.
    """
    decoded = feed.decode_pages(pages)
    page_columns = (
        "page_id",
        "fetch_id",
        "page",
        "landed_at",
        "reason",
        "total_pages",
        "order_count",
    )
    parsed = materialize(
        feed.orders_of(decoded, page_columns, F.posexplode_outer).select(
            *page_columns,
            "order_pos",
            read_integer(F.col("order_id"), BIGINT).alias("order_id"),
            parse_timestamp(F.col("created_at")).alias("created_at"),
            *("status_alias", "cpf", "payment_method", "coupom_code"),
            read_money(F.col("total_value")).alias("total_value"),
            feed.item_count().alias("item_count"),
        )
    )
    complete_fetch_pages, incomplete_fetches = split_fetches_by_completeness(
        parsed.filter(F.zeroifnull("order_pos") == 0)
    )
    orders = parsed.filter(F.isnotnull("order_pos")).join(
        complete_fetch_pages, "page_id", "left_semi"
    )
    return (
        orders.drop("page_id", "landed_at", "reason", "total_pages", "order_count"),
        incomplete_fetches,
    )


def quarantine_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Quarantine unreadable pages in `folder`, and return them with their failure reason.

    A page is `recovered` if a readable copy has also landed for the same fetch; other pages must be refetched.
    """
    decoded = feed.decode_pages(pages).withColumn(
        "body", F.when(F.isnotnull("reason"), F.col("body"))
    )
    classified = checkpoint(decoded.select(*QUARANTINED_PAGES.names))
    unreadable = classified.filter(F.isnotnull("reason"))
    quarantine_table(pages.sparkSession, folder).insert_absent(unreadable)

    readable_keys = (
        classified.filter(F.isnull("reason"))
        .select(*PAGE_KEY, F.lit(True).alias("answered"))
        .distinct()
    )
    return salted_join(
        unreadable, readable_keys, PAGE_KEY, "left", spread_by=["page_id"]
    ).select(
        *("page_id", "fetch_id", "page", "reason"),
        F.zeroifnull(F.length("body")).alias("body_length"),
        F.isnotnull("answered").alias("recovered"),
    )


def extract_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the paid orders to one row per purchased kit and stage them as CSV per window."""
    return stage_lines(
        read_pages(spark, data_dir), output_dir or new_scratch_path(spark, "staging")
    )


def extract_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each window's customers as CSV, with the first details seen per CPF."""
    return stage_customers(
        read_pages(spark, data_dir), output_dir or new_scratch_path(spark, "staging")
    )


def paged_feed_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the orders of complete fetches, and write the `incomplete_fetches` report."""
    orders, incomplete_fetches = read_fetches(read_pages(spark, data_dir))
    incomplete_fetches.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'fetches')}/incomplete_fetches"
    )
    return orders


def page_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine pages that cannot be decoded, and report which of them must be refetched."""
    return quarantine_pages(
        read_pages(spark, data_dir), output_dir or new_scratch_path(spark, "quarantine")
    )
