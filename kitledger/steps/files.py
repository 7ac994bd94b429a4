"""Individual steps for reading source CSV files and writing staging CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.readings import read_money
from kitledger.operators.constraints import cast_columns
from kitledger.plans.extracts import extract_customers, extract_order_lines
from kitledger.plans.imports import RECORD_ORDER, parse_window_files
from kitledger.plans.staged import resolve_customer_ids
from kitledger.rules import LINE_RULES, RESOLVED_LINE_RULES
from kitledger.schemas import ORDER_MONEY_COLUMNS
from kitledger.scratch import new_scratch_path
from kitledger.sources import delivered, staging
from kitledger.sources.datasets import read_cleaned_table
from kitledger.sources.delivered import FileLayout, read_delivered_files, parse_files

WINDOW_BOUNDS = ("batch_start", "batch_end")


def _read_valid_records(
    spark: SparkSession, data_dir: str, layout: FileLayout
) -> DataFrame:
    parsed_df = parse_files(read_delivered_files(spark, data_dir, layout), layout)
    return parsed_df.filter(F.isnull("reason")).select(*RECORD_ORDER, *layout.headers)


def normalize_kit_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three required columns of the exported kit tabs, renamed to English."""
    return _read_valid_records(spark, data_dir, delivered.KIT_TAB_LAYOUT)


def normalize_product_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two required columns of the exported product tabs, renamed to English."""
    return _read_valid_records(spark, data_dir, delivered.PRODUCT_TAB_LAYOUT)


def scan_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and per-column non-null counts for each exported tab with valid records."""
    kits_df = normalize_kit_sheet(spark, data_dir)
    products_df = normalize_product_sheet(spark, data_dir)
    non_null_counts = [
        F.count(name).alias(f"with_{name}") for name in delivered.KIT_TAB_LAYOUT.headers
    ]
    grouped_by_file = kits_df.unionByName(
        products_df, allowMissingColumns=True
    ).groupBy("file_id")
    return grouped_by_file.agg(F.count("*").alias("records"), *non_null_counts)


def scan_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source customer files, keeping all fields as strings."""
    return _read_valid_records(spark, data_dir, delivered.CUSTOMER_FILE_LAYOUT)


def scan_order_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source order files and cast the numeric columns. `order_date` remains a string."""
    cast_rules = [rule for rule in LINE_RULES if rule.column != "order_date"]
    return cast_columns(
        _read_valid_records(spark, data_dir, delivered.ORDER_FILE_LAYOUT), cast_rules
    )


def scan_resolved_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files of resolved lines and cast their columns, without applying validation rules."""
    return cast_columns(
        _read_valid_records(spark, data_dir, delivered.RESOLVED_FILE_LAYOUT),
        RESOLVED_LINE_RULES,
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order files of all batch windows, tagging each record with its window."""
    records_df = parse_window_files(
        read_delivered_files(spark, data_dir, delivered.ORDER_FILE_LAYOUT),
        delivered.ORDER_FILE_LAYOUT,
    )
    return records_df.filter(F.isnull("reason")).select(
        *WINDOW_BOUNDS, *RECORD_ORDER, "order_id", "cpf", "kit_sku"
    )


def missing_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged lines, replacing empty strings and missing-value markers with null."""
    return read_cleaned_table(spark, data_dir, "staged_lines")


def money_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line's monetary columns as decimals. Unparseable values become null."""
    money_cols = [read_money(F.col(name)).alias(name) for name in ORDER_MONEY_COLUMNS]
    return read_cleaned_table(spark, data_dir, "staged_lines").select(
        "row_id", *money_cols
    )


def write_order_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paid order lines to the staging area and read them back."""
    staging_dir = new_scratch_path(spark, "staging")
    extract_order_lines(spark, data_dir, staging_dir)
    staged_df = staging.read_windows(
        spark, f"{staging_dir}/orders", staging.LINE_FILE_SCHEMA
    )
    return cast_columns(staged_df, LINE_RULES).drop(*WINDOW_BOUNDS)


def write_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch window's customers to the staging area and read them back."""
    staging_dir = new_scratch_path(spark, "staging")
    extract_customers(spark, data_dir, staging_dir)
    return staging.read_windows(
        spark, f"{staging_dir}/customers", staging.CUSTOMER_FILE_SCHEMA
    ).drop(*WINDOW_BOUNDS)


def write_resolved_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines with resolved customer IDs to the staging area and read them back."""
    staging_dir = new_scratch_path(spark, "staging")
    resolve_customer_ids(spark, data_dir, staging_dir)
    return staging.read_windows(
        spark, f"{staging_dir}/resolved", staging.RESOLVED_FILE_SCHEMA
    ).drop(*WINDOW_BOUNDS)
