"""Uniqueness and referential integrity checks for the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.sources.warehouse import Warehouse

# Each unique key, with the (table, column) foreign keys that reference it.
KEY_CONSTRAINTS = (
    ("customers", ("id",), (("orders", "customer_id"),)),
    ("customers", ("cpf",), ()),
    ("products", ("sku",), (("kits_content", "product_sku"),)),
    ("kits", ("sku",), (("kits_content", "kit_sku"), ("orders", "kit_sku"))),
    ("kits_content", ("kit_sku", "product_sku"), ()),
    ("orders", ("id",), ()),
)


class IntegrityError(RuntimeError):
    """Raised when the warehouse contains a duplicate key or an orphaned foreign key."""


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per key value that is duplicated (`repeated`) or referenced but absent (`missing`).

    Every key value must occur exactly once in its parent table, so a single aggregation checks all constraints.
    """
    tables = {name: table.read() for name, table in warehouse.tables().items()}

    def select_key_values(
        key_name: str, table: str, columns: tuple[str, ...], weight: int
    ) -> DataFrame:
        value = F.to_json(F.array(*columns)).alias("value")
        non_null_rows = tables[table].dropna(subset=list(columns))
        return non_null_rows.select(
            F.lit(key_name).alias("key"), value, F.lit(weight).alias("held")
        )

    key_dfs = []
    for table, columns, foreign_keys in KEY_CONSTRAINTS:
        key_name = f"{table}({', '.join(columns)})"
        key_dfs.append(select_key_values(key_name, table, columns, weight=1))
        key_dfs.extend(
            select_key_values(key_name, child, (column,), weight=0)
            for child, column in foreign_keys
        )
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key", "value")
        .agg(F.sum("held").alias("held"))
    )
    violation_type = F.when(F.col("held") == 0, "missing").otherwise("repeated")
    return key_counts.filter(F.col("held") != 1).select(
        "key", "value", violation_type.alias("fault")
    )


def verify(warehouse: Warehouse) -> None:
    violations = (
        find_key_violations(warehouse).groupBy("key", "fault").count().collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{count} {kind} in {key}" for key, kind, count in sorted(violations)
            )
        )
