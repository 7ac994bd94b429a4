"""Prepare order lines for the fact table and read that table at order or line grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.keys import first_per_key
from kitledger.operators.skew import salted_join
from kitledger.schemas import LINE_KEY

LOAD_ORDER = ("batch_start", "seq")


def with_row_sequence(staged: DataFrame) -> DataFrame:
    """Add the `seq` column that orders staged rows within their batch window."""
    return staged.withColumn("seq", F.struct("row_id"))


def with_customer_ids(
    lines: DataFrame, customer_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Look up `customer_id` by exact CPF match. Unmatched lines are kept with a null `customer_id`."""
    return salted_join(lines, customer_keys, "cpf", "left", spread_by=spread_by)


def is_unmatched() -> Column:
    return F.isnull("customer_id")


def get_stored_line_keys(stored: DataFrame) -> DataFrame:
    """Return the distinct (order_id, item_pos) keys, so that heavily duplicated lines do not skew a join."""
    return stored.select(*LINE_KEY).distinct()


def deduplicate_new_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the first line in load order per (order_id, item_pos), excluding keys that are already stored."""
    return first_per_key(lines, LINE_KEY, LOAD_ORDER).join(
        get_stored_line_keys(stored), list(LINE_KEY), "left_anti"
    )


def aggregate_ordered_kits(lines: DataFrame, *measures: Column) -> DataFrame:
    """Return one kit row per ordered SKU, with an empty `name`, a `lines` count and any `measures`."""
    lines_by_sku = lines.filter(F.isnotnull("kit_sku")).groupBy(
        F.col("kit_sku").alias("sku")
    )
    return lines_by_sku.agg(
        F.lit("").alias("name"), F.count("*").alias("lines"), *measures
    )


def find_unknown_kits(
    lines: DataFrame, kits: DataFrame, *measures: Column
) -> DataFrame:
    """Return the rows of `aggregate_ordered_kits` whose SKU is missing from `kits`."""
    return aggregate_ordered_kits(lines, *measures).join(kits, "sku", "left_anti")


def stored_orders(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order, with `columns` from its first stored line, to avoid double-counting amounts."""
    keyed_lines = lines.filter(F.isnotnull("order_id")).select(
        "order_id", "id", *columns
    )
    return first_per_key(keyed_lines, ["order_id"], ["id"]).drop("id")


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reloaded lines on (order_id, item_pos), keeping `id` and `columns` from the first stored row."""
    keyed_lines = lines.filter(F.isnotnull("order_id")).select(
        *LINE_KEY, "id", *columns
    )
    return first_per_key(keyed_lines, LINE_KEY, ["id"])
