"""Run the fact table's data quality checks on the staged lines, one rule type at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.operators.constraints import (
    VIOLATIONS,
    count_foreign_key_values,
    rejects,
    find_duplicate_keys,
    validate_rows,
)
from kitledger.rules import KEYED_LINE_RULES
from kitledger.schemas import LINE_KEY
from kitledger.sources.datasets import read_cleaned_table, read_table


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_rows(
        read_cleaned_table(spark, data_dir, "staged_lines"), KEYED_LINE_RULES
    )


def _find_rule_violations(spark: SparkSession, data_dir: str, *rules: str) -> DataFrame:
    return (
        _read_validated_lines(spark, data_dir)
        .select("row_id", F.inline_outer(VIOLATIONS))
        .filter(F.col("rule").isin(*rules))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null values in required columns."""
    return _find_rule_violations(spark, data_dir, "not_null")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities below 1 and negative totals."""
    return _find_rule_violations(spark, data_dir, "range")


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length, and numbers and timestamps that fail to parse."""
    return _find_rule_violations(spark, data_dir, "too_long", "unreadable")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order_id, item_pos) keys in the staged lines."""
    return find_duplicate_keys(
        read_cleaned_table(spark, data_dir, "staged_lines"), LINE_KEY, "row_id"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged CPFs and SKUs that are missing from their parent table, with the line count for each."""
    lines = read_cleaned_table(spark, data_dir, "staged_lines")

    def find_orphans(column: str, parent_table: str, parent_key: str) -> DataFrame:
        counts = count_foreign_key_values(
            lines, column, read_table(spark, data_dir, parent_table), parent_key
        )
        return counts.filter("orphan").select(
            F.lit(column).alias("column_name"), "value", F.col("rows").alias("lines")
        )

    return find_orphans("cpf", "wh_customers", "cpf").union(
        find_orphans("kit_sku", "wh_kits", "sku")
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column rule violations in the format that a load writes to the rejects table."""
    return rejects(
        _read_validated_lines(spark, data_dir), "orders", LINE_KEY, F.struct("row_id")
    )
