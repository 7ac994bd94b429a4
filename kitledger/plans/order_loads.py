"""Order loads: daily increments, full backfills, prefiltered feed fetches and staged extracts."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import HISTORY_START, RUN_DATE
from kitledger.functions.dates import window_start
from kitledger.operators import pages as feed
from kitledger.operators.customers import CONTACT_COLUMNS
from kitledger.operators.fetches import split_fetches_by_completeness
from kitledger.operators.keys import filter_new_rows, first_per_key, build_key_prefilter
from kitledger.operators.lines import with_row_sequence
from kitledger.operators.pages import FEED_ORDER, created_between, creation_day, is_paid
from kitledger.operators.skew import repartition_across_tasks, salted_join
from kitledger.plans.loading import (
    DEFAULT_OPTIONS,
    LoadOptions,
    fail_on_unreadable,
    load_orders,
    load_pages,
    validate_lines,
    write_unless_empty,
)
from kitledger.schemas import INCOMPLETE_FETCHES, ORDER_LINES
from kitledger.scratch import checkpoint, materialize, working_copy
from kitledger.sources import staging
from kitledger.sources.datasets import read_cleaned_table, read_pages
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse


def select_pages_to_decode(page_index: Table, pages: DataFrame, day: date) -> DataFrame:
    """Return the pages that are not yet in `page_index` or are indexed as containing an order from `day`.

    Pages are filtered by id only. Because they landed together, they are then repartitioned across all tasks.
    """
    if page_index.version() == 0:
        return pages
    unindexed_pages = filter_new_rows(
        pages.select(*page_index.key), page_index.read(), page_index.key
    )
    pages_for_day = page_index.read().filter(F.array_contains("order_days", F.lit(day)))
    page_ids = checkpoint(
        unindexed_pages.select("page_id").union(pages_for_day.select("page_id"))
    )
    return repartition_across_tasks(
        build_key_prefilter(page_ids, ["page_id"])(pages), "page_id"
    )


def load_day(
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the paid orders created on the day before `run_date`; return the new lines.

    Each page is decoded and validated once. After that, its body is only read for days on which it has orders.
    """
    day = run_date - timedelta(days=1)
    order_filter = is_paid() & created_between(day, day)
    pages_to_decode = select_pages_to_decode(warehouse.page_index, pages, day)
    return load_pages(
        warehouse, pages_to_decode, order_filter, F.lit(day), options, index=True
    )


def load_history(
    warehouse: Warehouse,
    pages: DataFrame,
    first_day: date,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the paid orders created from `first_day` to the day before `run_date`; return the new lines.

    All weekly windows are loaded in one job. Ids are assigned in window order, and each customer gets the details
    from the first order in their latest window.
    """
    order_filter = is_paid() & created_between(first_day, run_date - timedelta(days=1))
    return load_pages(
        warehouse,
        pages,
        order_filter,
        window_start(creation_day(), first_day),
        options,
        index=True,
    )


def incomplete_fetches_table(warehouse: Warehouse) -> Table:
    """Return the table of fetches skipped by the latest `load_complete_fetches` run."""
    return warehouse.side_table("incomplete_fetches", INCOMPLETE_FETCHES, "fetch_id")


def load_complete_fetches(
    warehouse: Warehouse, pages: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load all orders from complete fetches; return the new lines with their `fetch_id`.

    Assumes the feed has already filtered to the paid orders of the requested window, so an order's status alias
    and creation time are not checked. The first line per window and CPF provides a customer candidate, and the
    last valid candidate in feed order wins.
    """
    sequenced = feed.extract_lines_and_pages(pages, F.lit(True)).withColumn(
        "seq", F.struct(*FEED_ORDER, "fetch_id")
    )
    with working_copy(validate_lines(sequenced, options)) as extracted:
        if options.strict:
            fail_on_unreadable(extracted)
        complete_pages, incomplete_fetches = split_fetches_by_completeness(
            feed.select_extracted_pages(extracted)
        )
        lines = feed.select_extracted_lines(extracted).join(
            materialize(complete_pages), "page_id", "left_semi"
        )
        dedup_key = ["batch_start", "batch_end", "cpf"]
        candidates = checkpoint(
            first_per_key(
                lines.select(*dedup_key, "seq", *CONTACT_COLUMNS), dedup_key, ["seq"]
            )
        )
        new_lines = load_orders(
            warehouse, candidates, lines, replace(options, last_offer_wins=True)
        )
        write_unless_empty(
            warehouse.quarantine.insert_absent, feed.select_unreadable_pages(extracted)
        )
        incomplete_fetches_table(warehouse).replace(incomplete_fetches)
    return new_lines.withColumn("fetch_id", F.col("seq.fetch_id"))


def load_staged(
    warehouse: Warehouse,
    customers: DataFrame,
    lines: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all windows of staged customers and lines, ordered by window and `row_id`; return the new lines."""
    with working_copy(validate_lines(with_row_sequence(lines), options)) as validated:
        return load_orders(warehouse, with_row_sequence(customers), validated, options)


def load_staging_area(
    warehouse: Warehouse, folder: str, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the CSV files staged in `folder` by the extract jobs, including any later edits; return the new lines.

    Customer files have no position columns, so within a window new customers are assigned ids in CPF order.
    """
    customers = staging.read_windows(
        warehouse.spark, f"{folder}/customers", staging.CUSTOMER_FILE_SCHEMA
    )
    candidates = checkpoint(customers.withColumn("seq", F.struct("batch_end", "cpf")))
    lines = staging.read_windows(
        warehouse.spark, f"{folder}/orders", staging.LINE_FILE_SCHEMA
    )
    with working_copy(
        validate_lines(lines.withColumn("seq", F.struct(*FEED_ORDER)), options)
    ) as validated:
        return load_orders(warehouse, candidates, validated, options)


def with_customer_details(
    lines: DataFrame, warehouse: Warehouse, *detail_columns: str
) -> DataFrame:
    customers = warehouse.customers.read().select(
        F.col("id").alias("customer_id"), *detail_columns
    )
    return salted_join(
        lines, customers, "customer_id", "inner", spread_by=["id"]
    ).select(*lines.columns, *detail_columns)


def daily_orders_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the previous day's paid orders from the landed pages, and return the appended lines."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    return load_day(warehouse, read_pages(spark, data_dir), run_date).select(
        *ORDER_LINES.names
    )


def backfill_orders_load(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the full order history, and return the appended lines with their window and customer details."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    new_lines = load_history(
        warehouse, read_pages(spark, data_dir), first_day, run_date
    )
    return with_customer_details(
        new_lines.select(*ORDER_LINES.names, "batch_start"),
        warehouse,
        "cpf",
        "name",
        "email",
        "phone",
    )


def prefiltered_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the complete fetches of a prefiltered feed, and return the appended lines with their customer details."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    new_lines = load_complete_fetches(warehouse, read_pages(spark, data_dir))
    return with_customer_details(
        new_lines.select(*ORDER_LINES.names, "fetch_id"),
        warehouse,
        "cpf",
        *CONTACT_COLUMNS,
    )


def staged_load_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a staged load before it writes lines, rerun it, and return the appended lines."""
    customers = read_cleaned_table(spark, data_dir, "staged_customers")
    lines = read_cleaned_table(spark, data_dir, "staged_lines")
    partial_warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    load_staged(partial_warehouse, customers, lines, LoadOptions(dimensions_only=True))

    return load_staged(
        Warehouse(spark, partial_warehouse.root), customers, lines
    ).select(*ORDER_LINES.names)
