"""Feed reports: reconcile the landed feed with the warehouse to find missed loads and later changes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.defaults import HISTORY_START, RUN_DATE
from kitledger.functions.dates import utc_day, utc_midnight, window_label, window_start
from kitledger.functions.readings import read_integer, read_money
from kitledger.operators.constraints import is_valid, validate_rows
from kitledger.operators.fetches import fetch_status, page_answers
from kitledger.operators.keys import first_per_key, last_per_key
from kitledger.operators.lines import get_stored_line_keys
from kitledger.operators.ordered import last_non_null, row_count, with_lookbacks
from kitledger.operators.pages import (
    FEED_ORDER,
    created_in_window,
    decode_pages,
    is_paid,
    item_count,
    explode_order_lines,
    orders_of,
)
from kitledger.operators.windows import build_weekly_windows
from kitledger.rules import KEYED_LINE_RULES
from kitledger.schemas import BIGINT, LINE_KEY
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines, read_pages, read_table

LANDING_ORDER = ("landed_at", "page_id", "order_pos")


def _get_order_occurrences(pages: DataFrame) -> DataFrame:
    """Return every order occurrence with a valid order ID on a parseable page, regardless of date or status."""
    orders = orders_of(decode_pages(pages), keep=("page_id", "landed_at"))
    return orders.withColumn(
        "order_id", read_integer(F.col("order_id"), BIGINT)
    ).filter(F.isnotnull("order_id"))


def compute_window_coverage(
    pages: DataFrame, lines: DataFrame, first_day: date, run_date: date
) -> DataFrame:
    """Count landed pages, stored lines and days with no lines for each weekly window before `run_date`."""
    last_day = run_date - timedelta(days=1)
    page_counts = (
        pages.filter(F.col("batch_start").between(first_day, last_day))
        .groupBy(window_start(F.col("batch_start"), first_day).alias("batch_start"))
        .agg(F.count("*").alias("landed_pages"))
    )
    order_day = utc_day("order_date")
    line_counts = (
        lines.filter(
            (F.col("order_date") >= utc_midnight(first_day))
            & (F.col("order_date") < utc_midnight(run_date))
        )
        .groupBy(window_start(order_day, first_day).alias("batch_start"))
        .agg(
            F.count("*").alias("stored_lines"),
            F.count_distinct(order_day).alias("filled_days"),
        )
    )
    windows = build_weekly_windows(pages.sparkSession, first_day, last_day).withColumn(
        "batch_label", window_label()
    )
    coverage = (
        windows.join(page_counts, "batch_start", "left")
        .join(line_counts, "batch_start", "left")
        .fillna(0)
    )
    empty_days = F.datediff("batch_end", "batch_start") + 1 - F.col("filled_days")
    return coverage.withColumn("empty_days", empty_days.cast("int")).drop("filled_days")


def reconcile_orders(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that are `not_loaded`, `no_longer_paid` or `changed` according to their latest feed record."""
    occurrences = _get_order_occurrences(pages).select(
        *("order_id", "page_id", "order_pos"),
        is_paid().eqNullSafe(True).alias("paid"),
        read_money(F.col("total_value")).alias("feed_total"),
        item_count().alias("feed_lines"),
    )
    stored_totals = lines.groupBy("order_id").agg(
        F.min_by("total_value", "id").alias("stored_total"),
        F.count_distinct("item_pos").cast("int").alias("stored_lines"),
    )
    paid = F.col("paid")
    totals_match = F.col("feed_total").eqNullSafe(F.col("stored_total")) & (
        F.col("feed_lines") == F.col("stored_lines")
    )
    finding = (
        F.when(
            F.isnull("stored_lines"),
            F.when(paid & (F.col("feed_lines") > 0), "not_loaded"),
        )
        .when(~paid, "no_longer_paid")
        .when(~totals_match, "changed")
    )
    return (
        last_per_key(occurrences, ["order_id"], ["page_id", "order_pos"])
        .join(stored_totals, "order_id", "left")
        .select(
            "order_id",
            finding.alias("finding"),
            "feed_total",
            "stored_total",
            "feed_lines",
            "stored_lines",
        )
        .filter(F.isnotnull("finding"))
    )


def detect_status_changes(pages: DataFrame) -> DataFrame:
    """Return the status transitions between consecutive occurrences of an order, numbered per order."""
    occurrences = checkpoint(
        _get_order_occurrences(pages).select("order_id", *LANDING_ORDER, "status_alias")
    )
    with_previous = with_lookbacks(
        occurrences,
        "order_id",
        LANDING_ORDER,
        before=last_non_null(F.struct("status_alias", "landed_at")),
    )
    status_changed = F.isnotnull("before") & ~F.col("status_alias").eqNullSafe(
        F.col("before.status_alias")
    )
    return with_lookbacks(
        with_previous.filter(status_changed),
        "order_id",
        LANDING_ORDER,
        earlier=row_count(),
    ).select(
        "order_id",
        (F.col("earlier") + 1).cast("int").alias("change_no"),
        F.col("before.status_alias").alias("old_alias"),
        F.col("status_alias").alias("new_alias"),
        F.col("before.landed_at").alias("last_seen_at"),
        F.col("landed_at").alias("changed_at"),
    )


def count_line_outcomes(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines on each window's parseable pages by the first reason that excludes them from loading.

    The remaining lines are `pending`: valid but not stored, either awaiting a load or missing their customer.
    """
    validated_lines = validate_rows(
        explode_order_lines(orders_of(decode_pages(pages))), KEYED_LINE_RULES
    )
    exclusion_reason = (
        F.when(~is_paid().eqNullSafe(True), "unpaid")
        .when(~created_in_window().eqNullSafe(True), "outside_window")
        .when(~is_valid(), "rejected")
    )
    landed_lines = checkpoint(
        validated_lines.select(
            *FEED_ORDER, "batch_end", "order_id", exclusion_reason.alias("fate")
        )
    )
    deduplicated_lines = first_per_key(
        landed_lines.filter(F.isnull("fate")), LINE_KEY, FEED_ORDER
    )
    pending_lines = deduplicated_lines.join(
        get_stored_line_keys(lines), list(LINE_KEY), "left_anti"
    ).withColumn("fate", F.lit("pending"))
    outcomes = landed_lines.unionByName(
        deduplicated_lines.withColumn("fate", F.lit("first"))
    ).unionByName(pending_lines)

    def count_outcome(outcome: str | None) -> Column:
        return F.count_if(F.col("fate").eqNullSafe(outcome))

    return outcomes.groupBy("batch_start", "batch_end").agg(
        *[
            count_outcome(outcome).alias(outcome)
            for outcome in ("unpaid", "outside_window", "rejected")
        ],
        (count_outcome(None) - count_outcome("first")).alias("repeated"),
        (count_outcome("first") - count_outcome("pending")).alias("stored"),
        count_outcome("pending").alias("pending"),
    )


def find_unfetched_windows(
    pages: DataFrame, first_day: date, run_date: date
) -> DataFrame:
    """Return the date ranges before `run_date` that no complete fetch covers, split at weekly window boundaries."""
    status = fetch_status(checkpoint(page_answers(decode_pages(pages))))
    requested_windows = pages.select("fetch_id", "batch_start", "batch_end").distinct()
    fetched_windows = requested_windows.join(
        status.filter(F.col("missing_pages") == 0), "fetch_id", "left_semi"
    ).drop("fetch_id")

    def explode_days(windows: DataFrame) -> DataFrame:
        valid_windows = windows.filter(F.col("batch_start") <= F.col("batch_end"))
        return valid_windows.withColumn(
            "day", F.explode(F.sequence("batch_start", "batch_end"))
        )

    weeks = build_weekly_windows(
        pages.sparkSession, first_day, run_date - timedelta(days=1)
    )
    missing_days = explode_days(weeks).join(
        explode_days(fetched_windows.distinct()), "day", "left_anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive missing days in a week.
    island_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("week").orderBy("day"))
    )
    islands = (
        missing_days.withColumnRenamed("batch_start", "week")
        .withColumn("run", island_key)
        .groupBy("week", "run")
    )
    return islands.agg(
        F.min("day").alias("batch_start"), F.max("day").alias("batch_end")
    ).drop("week", "run")


def weekly_batches(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report landed pages and stored lines per week, for backfill planning."""
    pages = read_table(spark, data_dir, "order_pages")
    lines = read_order_lines(spark, data_dir)
    return compute_window_coverage(pages, lines, first_day, run_date)


def feed_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose latest feed record does not match the warehouse."""
    return reconcile_orders(
        read_pages(spark, data_dir), read_order_lines(spark, data_dir)
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status changes between fetches, such as payments and cancellations."""
    return detect_status_changes(read_pages(spark, data_dir))


def landed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's landed line counts by outcome: excluded (by reason), stored or pending."""
    return count_line_outcomes(
        read_pages(spark, data_dir), read_order_lines(spark, data_dir)
    )


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report the windows to refetch so that every day is covered by at least one complete fetch."""
    return find_unfetched_windows(read_pages(spark, data_dir), first_day, run_date)
