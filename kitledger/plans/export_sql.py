"""DuckDB SQL for the expected checksums of a complete export."""

from pyspark.sql.types import StructType

from kitledger import schemas
from kitledger.sql_fragments import STORED_LINES_CTE, union_all


def _table_stats_sql(name: str, schema: StructType) -> str:
    null_count_expr = " + ".join(f"count(*) - count({field.name})" for field in schema)
    text_columns = [field.name for field in schema if field.dataType == schemas.TEXT]
    return f"""'{name}' AS table_name, count(*) AS row_count, {null_count_expr} AS null_cells,
        coalesce(sum(length(concat({", ".join(text_columns)}))), 0)::BIGINT AS text_length"""


EXPORT_WAREHOUSE_DATABASE_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT {_table_stats_sql("orders", schemas.ORDER_LINES)}, sum(quantity)::BIGINT AS units,
    sum(total_value)::DECIMAL(20, 2) AS line_value, max(order_date) AS last_order_date
FROM stored_lines
UNION ALL SELECT {_table_stats_sql("customers", schemas.CUSTOMERS)}, NULL, NULL, NULL FROM wh_customers
UNION ALL SELECT {_table_stats_sql("products", schemas.PRODUCTS)}, NULL, NULL, NULL FROM wh_products
UNION ALL SELECT {_table_stats_sql("kits", schemas.KITS)}, NULL, NULL, NULL FROM wh_kits
UNION ALL SELECT {_table_stats_sql("kits_content", schemas.KITS_CONTENT)}, sum(quantity)::BIGINT, NULL, NULL
FROM wh_kits_content"""


def _constraint_counts_sql(
    name: str, source_table: str, required: str, unique_keys: str, **minimums: int
) -> str:
    """Build a query that counts a table's violations per constraint. `required` and `unique_keys` are space-separated."""
    predicates = {
        (column, "not_null"): f"{column} IS NULL" for column in required.split()
    }
    predicates |= {
        (column, "range"): f"coalesce({column} < {minimum}, false)"
        for column, minimum in minimums.items()
    }
    for key in unique_keys.split():
        predicates[key, "unique"] = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY {required.split()[0]}) > 1"
        )
    flags_subquery = (
        f"(SELECT [{', '.join(predicates.values())}] AS flags FROM {source_table})"
    )
    return union_all(
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
            count(*) FILTER (flags[{index}]) AS violations, true AS refused,
            count(*) FILTER (NOT list_bool_or(flags)) AS published_rows FROM {flags_subquery}"""
        for index, (column, rule) in enumerate(predicates, start=1)
    )


REQUIRED_LINE_COLUMNS = """id item_pos order_date customer_id status quantity total_value total_product total_shipment
    transaction_value"""
LINE_MINIMUMS = dict(quantity=1, total_value=0, total_product=0, total_shipment=0)

ENFORCE_PUBLISHED_CONSTRAINTS_SQL = union_all(
    [
        _constraint_counts_sql(
            "customers", "wh_customers", "id name email cpf", "id cpf"
        ),
        _constraint_counts_sql("products", "wh_products", "sku", "sku"),
        _constraint_counts_sql("kits", "wh_kits", "sku", "sku"),
        _constraint_counts_sql(
            "kits_content",
            "wh_kits_content",
            "kit_sku product_sku quantity",
            "kit_sku,product_sku",
            quantity=1,
        ),
        _constraint_counts_sql(
            "orders", "wh_order_lines", REQUIRED_LINE_COLUMNS, "id", **LINE_MINIMUMS
        ),
    ]
)
