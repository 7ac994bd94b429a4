"""Steps shared by all order loads: upsert customers, insert unknown kits, then append order lines.

Each step is idempotent, and parent rows are written before the rows that reference them. A load that is
interrupted at any point can therefore be rerun and produces the same tables.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.constraints import (
    VIOLATIONS,
    rejects,
    validate_rows,
    filter_valid_rows,
    with_violation,
)
from kitledger.operators.customers import (
    compute_customer_upserts,
    select_customer_keys,
    get_first_candidate_per_window,
    extract_customer_candidates,
)
from kitledger.operators.lines import (
    LOAD_ORDER,
    is_unmatched,
    deduplicate_new_lines,
    aggregate_ordered_kits,
    with_customer_ids,
)
from kitledger.operators.ordered import with_row_numbers
from kitledger.operators.pages import (
    FEED_ORDER,
    extract_lines_and_pages,
    select_extracted_lines,
    select_extracted_pages,
    select_unreadable_pages,
)
from kitledger.rules import CUSTOMER_RULES, KEYED_LINE_RULES, LINE_RULES
from kitledger.schemas import LINE_KEY
from kitledger.scratch import checkpoint, working_copy
from kitledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """Raised when a row fails validation in a strict load, before anything is written."""


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load processes its input.

    source_zone: the time zone in which `order_date` was recorded.
    strict: fail before any write if a row is rejected, instead of loading the valid rows.
    skip_loaded: skip lines whose (order_id, item_pos) is already stored. If disabled, a rerun duplicates them.
    window_by_window: a line may only match a customer accepted in its own or an earlier window, as if each
        window were loaded separately.
    last_offer_wins: among customer candidates with the same `batch_start`, keep the last instead of the first.
    dimensions_only: stop once customers and kits are written.
    label: identifies the load, e.g. a micro-batch, so a retry reads the same customer snapshot as the first attempt.
    """

    source_zone: str = "UTC"
    strict: bool = False
    skip_loaded: bool = True
    window_by_window: bool = False
    last_offer_wins: bool = False
    dimensions_only: bool = False
    label: str = ""


DEFAULT_OPTIONS = LoadOptions()


def fail_on_rejects(rejected: DataFrame) -> None:
    example = rejected.first()
    if example is not None:
        raise RejectedRowsError(
            f"{example.table_name}.{example.column_name} breaks rule {example.rule} at {example.source_row}."
        )


def validate_lines(
    lines: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return validate_rows(
        lines,
        KEYED_LINE_RULES if options.skip_loaded else LINE_RULES,
        options.source_zone,
    )


def load_orders(
    warehouse: Warehouse,
    candidates: DataFrame,
    lines: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load raw customer `candidates` and validated `lines`, and return the new lines with their ids.

    `batch_start` and `seq` define the order of both inputs. Both are scanned several times, so they should be
    materialized rather than backed by an expensive query plan.
    """
    candidates = validate_rows(candidates, CUSTOMER_RULES)
    lines = lines.select(
        *LOAD_ORDER,
        "cpf",
        "item_pos",
        *[rule.column for rule in LINE_RULES],
        VIOLATIONS,
    )

    existing = warehouse.customers.matching(
        candidates.select("cpf").union(lines.select("cpf")), options.label
    )
    max_id = warehouse.customers.highest("id", options.label)
    upserts = compute_customer_upserts(
        existing, filter_valid_rows(candidates), max_id, options.last_offer_wins
    )
    resolved = checkpoint(_resolve_customers(lines, existing, upserts, options))
    rejected = rejects(candidates, "customers", ["cpf"], F.col("seq")).union(
        rejects(resolved, "orders", LINE_KEY, F.col("seq"))
    )
    if options.strict:
        fail_on_rejects(rejected)

    valid_lines = filter_valid_rows(resolved).drop("cpf")
    if options.skip_loaded:
        valid_lines = deduplicate_new_lines(
            valid_lines, warehouse.orders.matching(lines.select("order_id"))
        )
    new_lines = with_row_numbers(
        valid_lines, LOAD_ORDER, "id", after=warehouse.orders.highest("id")
    )

    write_unless_empty(warehouse.customers.upsert, upserts, options.label)
    if has_lines := not new_lines.isEmpty():
        warehouse.kits.insert_absent(aggregate_ordered_kits(new_lines))
    log.info("Customers and kits are written to %s", warehouse.root)
    if not options.dimensions_only:
        if has_lines:
            warehouse.orders.append(new_lines, options.label)
        # A label already makes the write idempotent on retry, so there is no need to read existing rejects.
        write_rejects = (
            warehouse.rejects.append
            if options.label
            else warehouse.rejects.insert_absent
        )
        write_unless_empty(write_rejects, rejected, options.label)
        log.info("Lines and rejects are written to %s", warehouse.root)
    return new_lines


def write_unless_empty(
    write: Callable[[DataFrame, str], None], df: DataFrame, label: str = ""
) -> None:
    """Write `df` only if it has rows, to avoid empty commits. `df` should be cheap to evaluate."""
    if not df.isEmpty():
        write(df, label)


def _resolve_customers(
    lines: DataFrame, existing: DataFrame, upserts: DataFrame, options: LoadOptions
) -> DataFrame:
    inserted = upserts.filter(F.col("outcome") == "inserted")
    customer_keys = select_customer_keys(existing).unionByName(
        inserted.select("cpf", F.col("id").alias("customer_id"), "first_batch"),
        allowMissingColumns=True,
    )
    is_unknown = is_unmatched()
    if options.window_by_window:
        is_unknown = is_unknown | (F.col("first_batch") > F.col("batch_start"))
    resolved = with_customer_ids(lines, customer_keys, spread_by=["seq"])
    return with_violation(resolved, is_unknown, "cpf", "unknown_customer").drop(
        "first_batch"
    )


def fail_on_unreadable(extracted: DataFrame) -> None:
    example = select_unreadable_pages(extracted).select("page_id").first()
    if example is not None:
        raise RejectedRowsError(f"Page {example.page_id} is unreadable.")


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    order_filter: Column,
    batch_start: Column,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    index: bool = False,
) -> DataFrame:
    """Load orders matching `order_filter` from landed pages, quarantine unreadable pages, and return the new lines.

    `batch_start` is the first day of the window that an order belongs to. Customer details come from the first
    line in feed order per window and CPF. If `index` is set, the pages are added to the page index as the last step.
    """
    sequenced = extract_lines_and_pages(pages, order_filter).withColumns(
        {"seq": F.struct(*FEED_ORDER), "batch_start": batch_start}
    )
    with working_copy(validate_lines(sequenced, options)) as extracted:
        if options.strict:
            fail_on_unreadable(extracted)
        lines = select_extracted_lines(extracted)
        candidates = checkpoint(
            get_first_candidate_per_window(extract_customer_candidates(lines))
        )
        new_lines = load_orders(warehouse, candidates, lines, options)
        write_unless_empty(
            warehouse.quarantine.insert_absent, select_unreadable_pages(extracted)
        )
        if index:
            write_unless_empty(
                warehouse.page_index.insert_absent, select_extracted_pages(extracted)
            )
    return new_lines
