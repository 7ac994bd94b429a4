"""Deduplicate the customer details on orders into one row per CPF.

A *candidate* is one observed customer record: name, email, phone and cpf, with the `batch_start` of its window
and a sortable `seq` that orders it within the window. CPFs are compared exactly, without normalization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.keys import first_per_key
from kitledger.operators.ordered import with_row_numbers
from kitledger.scratch import checkpoint

CONTACT_COLUMNS = ("name", "email", "phone")


def contact() -> Column:
    """Return the three contact columns as a struct. Struct equality is null-safe for each field."""
    return F.struct(*CONTACT_COLUMNS)


def extract_customer_candidates(lines: DataFrame) -> DataFrame:
    """Return one candidate per order line, so an order without items yields no customer."""
    return lines.select("batch_start", "seq", "cpf", *CONTACT_COLUMNS)


def get_first_candidate_per_window(candidates: DataFrame) -> DataFrame:
    """Return each CPF's first candidate in each window. Its nulls are never filled from later candidates."""
    return first_per_key(candidates, ["batch_start", "cpf"], ["seq"])


def deduplicate_customer_candidates(
    candidates: DataFrame, last_wins: bool = False
) -> DataFrame:
    """Keep the first candidate (the last if `last_wins`) of each CPF's latest window, with `first_seen` and `rows_seen`.

    The result is independent of arrival order. Also supports streaming DataFrames.
    """
    details = F.struct(*CONTACT_COLUMNS, "batch_start")
    first_candidate = F.min_by(
        details, F.struct((-F.unix_date("batch_start")).alias("age"), "seq")
    )
    deduplicated = candidates.groupBy("cpf").agg(
        (
            F.max_by(details, F.struct("batch_start", "seq"))
            if last_wins
            else first_candidate
        ).alias("winner"),
        F.min(F.struct("batch_start", "seq")).alias("first_seen"),
        F.count("*").alias("rows_seen"),
    )
    return deduplicated.select("cpf", "winner.*", "first_seen", "rows_seen")


def compute_customer_upserts(
    existing: DataFrame, candidates: DataFrame, max_id: int, last_wins: bool = False
) -> DataFrame:
    """Return the customers to insert or update from valid `candidates`, with their `outcome` and `first_batch`.

    The selected candidate replaces all contact columns, so a null phone overwrites an existing one. Existing
    customers keep their id; new ones get sequential ids after `max_id` in order of first appearance.
    """
    existing_contacts = existing.select("cpf", "id", contact().alias("before"))
    joined = deduplicate_customer_candidates(candidates, last_wins).join(
        existing_contacts, "cpf", "left"
    )
    changed = checkpoint(
        joined.filter(~contact().eqNullSafe(F.col("before"))).drop("before")
    )
    inserted = with_row_numbers(
        changed.filter(F.isnull("id")), ["first_seen"], "next_id", after=max_id
    )
    return inserted.unionByName(
        changed.filter(F.isnotnull("id")), allowMissingColumns=True
    ).select(
        "cpf",
        F.coalesce("id", "next_id").alias("id"),
        *CONTACT_COLUMNS,
        F.when(F.isnull("id"), "inserted").otherwise("updated").alias("outcome"),
        F.col("first_seen.batch_start").alias("first_batch"),
    )


def select_customer_keys(customers: DataFrame) -> DataFrame:
    return customers.select("cpf", F.col("id").alias("customer_id"))
