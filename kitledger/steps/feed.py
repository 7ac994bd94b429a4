"""The individual steps that transform landed pages into order lines and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import day_before, utc_day, window_label
from kitledger.functions.readings import parse_timestamp
from kitledger.operators import pages
from kitledger.operators.customers import (
    get_first_candidate_per_window,
    extract_customer_candidates,
)
from kitledger.operators.fetches import filter_expected_responses, page_answers
from kitledger.schemas import CUSTOMER_FILE_COLUMNS, ORDER_FILE_COLUMNS
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_pages, read_table

ORDER = ("page_id", "order_pos")
LINE_POSITION_KEY = (*ORDER, "item_pos")


def _read_decoded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.decode_pages(read_pages(spark, data_dir))


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.orders_of(_read_decoded_pages(spark, data_dir))


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_customer_candidates(
        pages.paid_lines(read_pages(spark, data_dir)).withColumn(
            "seq", F.struct(*LINE_POSITION_KEY)
        )
    )


def scan_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response used for each page from 1 to its fetch's `total_pages`."""
    responses = filter_expected_responses(
        checkpoint(page_answers(_read_decoded_pages(spark, data_dir)))
    )
    return responses.select("fetch_id", "page", "total_pages", "page_id", "order_count")


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested window with its staging partition label and page count."""
    windows = read_table(spark, data_dir, "order_pages").groupBy(
        "batch_start", "batch_end"
    )
    return windows.agg(window_label().alias("batch_label"), F.count("*").alias("pages"))


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's due day (the UTC day before it landed) and how many days its window lags behind that."""
    due_day = day_before(utc_day("landed_at"))
    landed_pages = read_table(spark, data_dir, "order_pages")
    return landed_pages.select(
        "page_id",
        due_day.alias("due_day"),
        F.datediff(due_day, "batch_end").alias("days_late"),
    )


def parse_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's parse status, total page count and order count."""
    is_readable = F.isnull("reason").alias("readable")
    return _read_decoded_pages(spark, data_dir).select(
        "page_id", is_readable, "total_pages", "order_count"
    )


def explode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each readable page into one row per order."""
    return _read_orders(spark, data_dir).select(
        *ORDER, "order_id", pages.item_count().alias("item_count")
    )


def filter_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose status alias is exactly 'paid'."""
    return (
        _read_orders(spark, data_dir)
        .filter(pages.is_paid())
        .select(*ORDER, "order_id", "status")
    )


def filter_created_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders created within their page's date window."""
    orders_in_window = _read_orders(spark, data_dir).filter(pages.created_in_window())
    return orders_in_window.select(
        *ORDER, "order_id", pages.creation_day().alias("created_on")
    )


def flatten_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer, payment, amount, address, coupon and marketing fields as raw strings."""
    return (
        _read_orders(spark, data_dir)
        .select(*ORDER, *pages.ORDER_PATHS)
        .drop("created_at", "status_alias")
    )


def first_transaction_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields extracted from each order's first transaction and first payment."""
    payment_columns = (
        "order_date",
        "transaction_installments",
        "transaction_value",
        "payment_method",
    )
    return _read_orders(spark, data_dir).select(*ORDER, *payment_columns)


def optional_coupon_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's coupon code, or null where the feed sends an empty array or object."""
    return _read_orders(spark, data_dir).select(*ORDER, "coupom_code")


def order_timestamp(
    spark: SparkSession, data_dir: str, source_zone: str = "UTC"
) -> DataFrame:
    """Return the time of each order's first transaction, as the raw string and as the parsed timestamp."""
    raw_date = F.col("order_date")
    return _read_orders(spark, data_dir).select(
        *ORDER,
        raw_date.alias("sent"),
        parse_timestamp(raw_date, source_zone).alias("instant")
    )


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order into one row per purchased kit."""
    return pages.explode_order_lines(_read_orders(spark, data_dir)).select(
        *LINE_POSITION_KEY, "order_id", *pages.ITEM_PATHS
    )


def drop_contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw paid lines without name, email and phone. The CPF is kept as the customer join key."""
    return pages.paid_lines(read_pages(spark, data_dir)).select(
        *LINE_POSITION_KEY, *ORDER_FILE_COLUMNS
    )


def project_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate customer record from each paid line."""
    return _offers(spark, data_dir).select("seq.*", *CUSTOMER_FILE_COLUMNS)


def first_customer_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first customer candidate per window and CPF, with the position of its source line."""
    return get_first_candidate_per_window(_offers(spark, data_dir)).select(
        "batch_start", "seq.*", *CUSTOMER_FILE_COLUMNS
    )
