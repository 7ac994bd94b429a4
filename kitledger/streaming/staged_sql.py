"""DuckDB SQL queries for the final results of the staged customer and line streams."""

from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    CLEANED_LINES_CTE,
    VALID_CUSTOMER_PREDICATE,
)

STREAM_CUSTOMER_UPSERT_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE}
SELECT cpf, name, email, phone, batch_start, min(batch_start) OVER (PARTITION BY cpf) AS first_batch,
    count(*) OVER (PARTITION BY cpf) AS rows_seen
FROM customer_cells WHERE {VALID_CUSTOMER_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY batch_start DESC, row_id) = 1"""

STREAM_LINE_DEDUP_SQL = f"""
WITH {CLEANED_LINES_CTE}
SELECT order_id, item_pos, row_id, batch_start, cpf, order_date, kit_sku, quantity, total_value
FROM line_cells WHERE order_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id, item_pos)"""

STREAM_LINES_WITH_CUSTOMERS_SQL = f"""
WITH {CLEANED_LINES_CTE}, {CLEANED_CUSTOMERS_CTE},
firsts AS (SELECT * FROM customer_cells QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_start, cpf))
SELECT l.row_id, batch_start, order_id, item_pos, kit_sku, cpf, c.row_id AS customer_row_id, name, email
FROM line_cells l JOIN firsts c USING (batch_start, cpf)"""
