"""Sums, ratios and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitledger.schemas import MONEY_TOTAL


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    return total(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` in double precision; null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def row_fingerprint(*column_names: str) -> list[Column]:
    """Return two 64-bit hashes to shuffle in place of wide rows. Nulls hash differently from non-null values."""
    hash_inputs = [
        expr for name in column_names for expr in (F.col(name), F.isnull(name))
    ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]
