"""Expand kit sales into their component unit products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.skew import (
    repartition_across_tasks,
    salted_join,
    estimate_post_join_salt_counts,
)

SALT_COLUMN = "_product_salt"


def expand_sales_to_products(
    sales: DataFrame, contents: DataFrame, stored_lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per sale (kit_sku, quantity) and product in its kit, with `per_kit` and the resulting `units`.

    Kits are expanded one level only. A sale with no kit or no kit contents keeps its own quantity under a
    null `product_sku`, so no sales are dropped. `sales` is either pre-aggregated per kit or at line grain;
    in the latter case, pass the source table as `stored_lines` so it can be sampled for hot keys.
    """
    components = contents.withColumnRenamed("quantity", "per_kit")
    if stored_lines is None:
        products = sales.join(components, "kit_sku", "left")
    else:
        products = salted_join(
            sales,
            components,
            "kit_sku",
            "left",
            spread_by=["id"],
            sample_from=stored_lines,
        )
    per_kit = F.coalesce("per_kit", F.lit(1)).cast("bigint")
    return products.withColumns(
        {"per_kit": per_kit, "units": F.col("quantity") * per_kit}
    )


def compute_product_salt_counts(stored_lines: DataFrame, contents: DataFrame) -> Column:
    """Return the salt count for each row's `product_sku`: one for most products, more for best-sellers."""
    return estimate_post_join_salt_counts(
        stored_lines, contents, "kit_sku", "product_sku"
    )


def repartition_by_product(
    df: DataFrame, salt_count: Column, spread_by: str
) -> DataFrame:
    """Add `SALT_COLUMN` and shuffle once for all aggregations and windows keyed on it and `product_sku`.

    A product with `salt_count` above 1 is spread across tasks, but its rows with the same `spread_by` stay colocated.
    """
    return repartition_across_tasks(
        df.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), salt_count)),
        "product_sku",
        SALT_COLUMN,
    )
