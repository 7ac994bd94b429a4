"""The data-quality reports in DuckDB SQL."""

from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    CLEANED_LINES_CTE,
    LINE_TEXT_COLUMNS,
    MISSING_MARKER_LITERALS,
    CLEANED_SHEETS_CTE,
    STORED_LINES_CTE,
    union_all,
)

# (table name, source table or CTE, key as a string expression, ID column)
KEYED_TABLES = (
    ("staged_customers", "customer_cells", "batch_start || '|' || cpf", "row_id"),
    ("staged_lines", "line_cells", "order_id || '|' || item_pos", "row_id"),
    ("kit_sheet", "kit_cells", "sku", "row_id"),
    ("product_sheet", "product_cells", "sku", "row_id"),
    ("wh_order_lines", "wh_order_lines", "order_id || '|' || item_pos", "id"),
)

DUPLICATE_KEY_REPORT_SQL = (
    f"WITH {CLEANED_CUSTOMERS_CTE}, {CLEANED_LINES_CTE}, {CLEANED_SHEETS_CTE}\n"
    + union_all(f"""SELECT '{table}' AS table_name, row_key, copies, versions, first_id
    FROM (SELECT {key_expr} AS row_key, count(*) AS copies, min({id_column}) AS first_id FROM {source} GROUP BY 1)
    JOIN (SELECT {key_expr} AS row_key, count(*) AS versions
        FROM (SELECT DISTINCT * EXCLUDE ({id_column}) FROM {source}) GROUP BY 1) USING (row_key)
    WHERE copies > 1""" for table, source, key_expr, id_column in KEYED_TABLES)
)

# (child table name, source table or CTE, foreign key column, query for the parent keys)
FOREIGN_KEY_CHECKS = (
    ("wh_order_lines", "wh_order_lines", "customer_id", "SELECT id FROM wh_customers"),
    ("wh_order_lines", "wh_order_lines", "kit_sku", "SELECT sku FROM wh_kits"),
    ("wh_kits_content", "wh_kits_content", "kit_sku", "SELECT sku FROM wh_kits"),
    (
        "wh_kits_content",
        "wh_kits_content",
        "product_sku",
        "SELECT sku FROM wh_products",
    ),
    ("staged_lines", "line_cells", "cpf", "SELECT cpf FROM wh_customers"),
    ("staged_lines", "line_cells", "kit_sku", "SELECT sku FROM wh_kits"),
)

FOREIGN_KEY_ORPHANS_SQL = f"WITH {CLEANED_LINES_CTE}\n" + union_all(
    f"""SELECT '{table}.{column}' AS child, count(*) AS child_rows, count(*) - count({column}) AS null_rows,
        count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys, min(orphan) AS first_orphan
    FROM (SELECT {column}, CASE WHEN {column} NOT IN ({parent_keys_sql}) THEN {column}::VARCHAR END AS orphan FROM {source})"""
    for table, source, column, parent_keys_sql in FOREIGN_KEY_CHECKS
)

STAGING_PROFILE_SQL = union_all(
    f"""SELECT '{column}' AS column_name,
        (SELECT count(*) FROM staged_lines WHERE {column} IS NULL) AS null_cells,
        (SELECT count(*) FROM staged_lines WHERE {column} IN ({MISSING_MARKER_LITERALS})) AS marker_cells,
        count(*) AS distinct_values, max(length({column}))::INTEGER AS max_length,
        first({column} ORDER BY n DESC, {column}) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {column}, count(*) AS n FROM staged_lines WHERE {column} NOT IN ({MISSING_MARKER_LITERALS}) GROUP BY 1)"""
    for column in LINE_TEXT_COLUMNS
)

ORDER_TOTAL_MISMATCHES_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT order_id, order_date, total_value,
    (total_product + total_shipment - coalesce(coupom_value, 0))::DECIMAL(13, 2) AS expected,
    (total_value - expected)::DECIMAL(13, 2) AS difference
FROM stored_orders WHERE difference <> 0"""

ORDER_VALUE_OUTLIERS_SQL = f"""
WITH {STORED_LINES_CTE},
centered AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS order_month, total_value,
        quantile_disc(total_value, 0.5) OVER (PARTITION BY order_month) AS month_median
    FROM stored_orders)
SELECT *, (quantile_disc(abs(total_value - month_median), 0.5) OVER (PARTITION BY order_month))::DECIMAL(11, 2)
    AS month_mad
FROM centered QUALIFY month_mad > 0 AND abs(total_value - month_median) > 10 * month_mad"""
