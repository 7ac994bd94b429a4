"""Reconcile stored orders with their latest state in the feed.

Loads are append-only, so they miss cancellations and edits made after an order is loaded. This job takes each
stored order's latest occurrence in the landed pages and deletes, updates or inserts lines to match it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.operators.constraints import is_valid, validate_rows
from kitledger.operators.keys import last_per_key, split_by_id
from kitledger.operators.lines import (
    aggregate_ordered_kits,
    get_stored_line_keys,
    stored_orders,
)
from kitledger.operators.ordered import with_row_numbers
from kitledger.operators.pages import (
    decode_pages,
    is_paid,
    explode_order_lines,
    orders_of,
)
from kitledger.operators.skew import salted_join
from kitledger.rules import LINE_RULES
from kitledger.schemas import (
    BIGINT,
    LINE_KEY,
    ORDER_LINES,
    ORDER_MONEY_COLUMNS,
    TEXT,
    columns,
)
from kitledger.scratch import materialize, working_copy
from kitledger.sources.datasets import read_pages
from kitledger.sources.table import MONTH, Table
from kitledger.sources.warehouse import Warehouse

CANCELLED, CORRECTED = "cancelled", "corrected"
CORRECTED_COLUMNS = ("kit_sku", "quantity", *ORDER_MONEY_COLUMNS)
OCCURRENCE_KEY = ["order_id", "page_id", "order_pos"]


def superseded_lines_table(warehouse: Warehouse) -> Table:
    """Return the history table holding the previous version of every removed or updated line."""
    return warehouse.side_table("superseded_lines", ORDER_LINES)


def uncorrected_orders_table(warehouse: Warehouse) -> Table:
    """Return the table of orders the latest run skipped as `other_cpf`, `other_alias`, `no_lines` or `broken_rule`."""
    return warehouse.side_table(
        "uncorrected_orders", columns(order_id=BIGINT, page_id=BIGINT, verdict=TEXT)
    )


def correct_orders(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Apply each order's latest feed state, and return each changed line with its `action`: removed, updated or added.

    The fact table is updated last and in a single write, so an interrupted run is safe to retry.
    """
    feed_lines = validate_rows(
        explode_order_lines(orders_of(decode_pages(pages)), F.posexplode_outer),
        LINE_RULES,
    )
    line_columns = [
        name for name in ORDER_LINES.names if name not in ("id", "customer_id")
    ]
    projected = feed_lines.select(
        "page_id",
        "order_pos",
        "cpf",
        "status_alias",
        is_valid().alias("valid"),
        *line_columns,
    )
    with working_copy(projected.filter(F.isnotnull("order_id"))) as occurrences:
        stored_lines = warehouse.orders.matching(occurrences.select("order_id")).drop(
            MONTH
        )
        classified = materialize(
            _classify_orders(occurrences, stored_lines, warehouse.customers.read())
        )
        is_applicable = F.col("verdict").isin(CANCELLED, CORRECTED)
        changes = materialize(
            _diff_order_lines(
                occurrences,
                classified.filter(is_applicable),
                stored_lines,
                warehouse.orders.highest("id"),
            )
        )

    uncorrected_orders_table(warehouse).replace(classified.filter(~is_applicable))
    if not changes.isEmpty():
        superseded_lines, unchanged_lines = split_by_id(
            warehouse.orders.read().drop(MONTH), changes.select("id")
        )
        upserts = changes.filter(F.col("action") != "removed").drop("action")
        superseded_lines_table(warehouse).insert_absent(superseded_lines)
        warehouse.kits.insert_absent(aggregate_ordered_kits(upserts))
        warehouse.orders.replace(unchanged_lines.unionByName(upserts))
    return changes


def _classify_orders(
    occurrences: DataFrame, stored_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the latest occurrence of each stored order, with its `customer_id` and its classification in `verdict`."""
    summaries = occurrences.groupBy(*OCCURRENCE_KEY, "cpf", "status_alias").agg(
        F.count("item_pos").alias("lines"), F.every("valid").alias("valid")
    )
    latest = materialize(
        last_per_key(summaries, ["order_id"], ["page_id", "order_pos"]).join(
            stored_orders(stored_lines, "customer_id"), "order_id"
        )
    )
    customer_cpfs = customers.select(
        F.col("id").alias("customer_id"), F.col("cpf").alias("stored_cpf")
    )
    verdict = (
        F.when(~(F.col("cpf") == F.col("stored_cpf")).eqNullSafe(True), "other_cpf")
        .when(F.col("status_alias") == CANCELLED, CANCELLED)
        .when(~is_paid().eqNullSafe(True), "other_alias")
        .when(F.col("lines") == 0, "no_lines")
        .when(~F.col("valid"), "broken_rule")
        .otherwise(CORRECTED)
    )
    joined = salted_join(
        latest, customer_cpfs, "customer_id", "left", spread_by=["order_id"]
    )
    return joined.select(*OCCURRENCE_KEY, "customer_id", verdict.alias("verdict"))


def _diff_order_lines(
    occurrences: DataFrame, classified: DataFrame, stored_lines: DataFrame, max_id: int
) -> DataFrame:
    """Return the full row for each changed line: new values if updated or added, old values if removed."""
    desired = materialize(
        occurrences.join(
            classified.filter(F.col("verdict") == CORRECTED), OCCURRENCE_KEY
        )
    )
    current = materialize(
        salted_join(stored_lines, classified, "order_id", "left_semi", spread_by=["id"])
    )

    values = F.struct(*CORRECTED_COLUMNS)
    joined = salted_join(
        current,
        desired.select(*LINE_KEY, values.alias("new")),
        LINE_KEY,
        "left",
        spread_by=["id"],
    )
    output_values = F.coalesce("new", values)
    changed = joined.filter(~values.eqNullSafe(F.col("new"))).select(
        *[
            output_values[name].alias(name) if name in CORRECTED_COLUMNS else name
            for name in ORDER_LINES.names
        ],
        F.when(F.isnull("new"), "removed").otherwise("updated").alias("action"),
    )
    missing = desired.join(get_stored_line_keys(current), list(LINE_KEY), "left_anti")
    added = with_row_numbers(missing, LINE_KEY, "id", after=max_id)
    return changed.union(added.select(*ORDER_LINES.names, F.lit("added")))


def apply_order_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orders cancelled since they were loaded, update edited orders, and return the changed lines."""
    changes = correct_orders(
        Warehouse.adopt(spark, data_dir, output_dir), read_pages(spark, data_dir)
    )
    return changes.select("id", "action", *LINE_KEY, "customer_id", *CORRECTED_COLUMNS)
