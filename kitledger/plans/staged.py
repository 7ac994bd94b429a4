"""Individual steps of a staged load, for teams that run and inspect them one at a time."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import window_label
from kitledger.operators.constraints import (
    VIOLATIONS,
    is_valid,
    rejects,
    validate_rows,
    filter_valid_rows,
    with_violation,
)
from kitledger.operators.customers import (
    CONTACT_COLUMNS,
    compute_customer_upserts,
    select_customer_keys,
)
from kitledger.operators.lines import (
    with_row_sequence,
    is_unmatched,
    find_unknown_kits,
    with_customer_ids,
)
from kitledger.rules import CUSTOMER_RULES, KEYED_LINE_RULES, KIT_RULES, PRODUCT_RULES
from kitledger.schemas import BIGINT, DAY, INT, RESOLVED_FILE_COLUMNS, TEXT, columns
from kitledger.scratch import checkpoint, materialize, new_scratch_path
from kitledger.sources import staging
from kitledger.sources.datasets import read_cleaned_table, read_table
from kitledger.sources.outputs import write_split_by_outcome
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATION_OUTCOMES = ("valid", "rejected")
DIMENSION_RULES = {
    "staged_customers": CUSTOMER_RULES,
    "kit_sheet": KIT_RULES,
    "product_sheet": PRODUCT_RULES,
}


def merge_customers(warehouse: Warehouse, staged_customers: DataFrame) -> DataFrame:
    """Upsert staged customers by CPF; return every customer as `inserted`, `updated` or `unchanged`."""
    candidates = validate_rows(with_row_sequence(staged_customers), CUSTOMER_RULES)
    existing = warehouse.customers.read()
    upserts = compute_customer_upserts(
        existing, filter_valid_rows(candidates), warehouse.customers.highest("id")
    ).drop("first_batch")
    unchanged = existing.join(upserts, "cpf", "left_anti").withColumn(
        "outcome", F.lit("unchanged")
    )
    merged = upserts.unionByName(unchanged)
    warehouse.customers.replace(merged)
    warehouse.rejects.insert_absent(
        rejects(candidates, "customers", ["cpf"], F.col("seq"))
    )
    return merged.select("cpf", "id", *CONTACT_COLUMNS, "outcome")


def unmatched_lines_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of lines that matched no customer in the latest run."""
    schema = columns(
        row_id=BIGINT, batch_start=DAY, order_id=BIGINT, item_pos=INT, cpf=TEXT
    )
    return Table(spark, f"{folder}/unmatched_lines", schema, ("row_id",))


def stage_resolved_lines(
    lines: DataFrame, customers: DataFrame, folder: str
) -> DataFrame:
    """Stage the lines in `folder/resolved` with the customer id in place of the CPF, and return them.

    Unmatched lines are kept with a null customer id, and are also written with their CPF to `unmatched_lines`.
    """
    resolved = materialize(
        with_customer_ids(
            lines.drop("kit_name"),
            select_customer_keys(customers),
            spread_by=["row_id"],
        )
    )
    labelled = resolved.withColumn(staging.WINDOW, window_label())
    staging.write_windows(
        labelled, f"{folder}/resolved", staging.RESOLVED_FILE_SCHEMA.names
    )

    unmatched_table = unmatched_lines_table(lines.sparkSession, folder)
    unmatched_table.replace(resolved.filter(is_unmatched()))
    log.info(
        "%d staged lines have no customer; they are listed in %s",
        unmatched_table.read().count(),
        unmatched_table.folder,
    )
    value_columns = [name for name in RESOLVED_FILE_COLUMNS if name != "order_id"]
    return resolved.select(
        "row_id", "batch_start", "order_id", "item_pos", *value_columns
    )


def insert_missing_kits(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert a placeholder kit named '' for each valid ordered SKU missing from the kit table; return those kits."""
    missing_kits = find_unknown_kits(
        lines, warehouse.kits.read(), F.min("batch_start").alias("first_batch")
    )
    new_kits = checkpoint(filter_valid_rows(validate_rows(missing_kits, KIT_RULES)))
    warehouse.kits.append(new_kits)
    return new_kits


def validate_staged_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve customer ids for staged lines, cast their columns, and flag every rule violation."""
    resolved = with_customer_ids(
        lines, select_customer_keys(customers), spread_by=["row_id"]
    )
    return with_violation(
        validate_rows(resolved, KEYED_LINE_RULES),
        is_unmatched(),
        "cpf",
        "unknown_customer",
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged customers into the customer table by CPF, and return the outcome for each customer."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    return merge_customers(
        warehouse, read_cleaned_table(spark, data_dir, "staged_customers")
    )


def resolve_customer_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each staged line's CPF with the stored customer id, and stage the result as CSV."""
    lines = read_cleaned_table(spark, data_dir, "staged_lines")
    customers = read_table(spark, data_dir, "wh_customers")
    return stage_resolved_lines(
        lines, customers, output_dir or new_scratch_path(spark, "staging")
    )


def infer_missing_kits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert an unnamed kit for each unknown SKU in the staged lines, including invalid lines; return those kits."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    return insert_missing_kits(
        warehouse, read_cleaned_table(spark, data_dir, "staged_lines")
    )


def line_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected staged lines separately, and return one row per rule violation."""
    lines = read_cleaned_table(spark, data_dir, "staged_lines")
    customers = read_table(spark, data_dir, "wh_customers")
    folder = output_dir or new_scratch_path(spark, "screened-lines")
    _, rejected = write_split_by_outcome(
        validate_staged_lines(lines, customers), folder, is_valid(), VALIDATION_OUTCOMES
    )
    return rejected.select("row_id", F.inline(VIOLATIONS))


def dimension_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected staged customers and sheet rows separately; return each null or length violation."""
    folder = output_dir or new_scratch_path(spark, "screened-dimensions")
    reports = []
    for name, rules in DIMENSION_RULES.items():
        validated = validate_rows(read_cleaned_table(spark, data_dir, name), rules)
        _, rejected = write_split_by_outcome(
            validated, f"{folder}/{name}", is_valid(), VALIDATION_OUTCOMES
        )
        reports.append(
            rejected.select(
                F.lit(name).alias("table_name"), "row_id", F.inline(VIOLATIONS)
            )
        )
    return (
        reduce(DataFrame.union, reports)
        .withColumn("text_length", F.length("raw_value"))
        .drop("raw_value")
    )
