"""DuckDB SQL equivalents of the steps that load the warehouse tables."""

from kitledger.schemas import RESOLVED_FILE_COLUMNS
from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    CLEANED_LINES_CTE,
    LINE_VALUE_SELECT_LIST,
    append,
    catalog,
    upsert,
)

WITH_RESOLVED_LINES = f"""WITH {CLEANED_LINES_CTE},
resolved AS (SELECT l.*, id AS customer_id FROM line_cells l LEFT JOIN wh_customers USING (cpf))"""

WITH_APPENDED_LINES = f"""WITH {CLEANED_LINES_CTE},
raw_lines AS (SELECT *, batch_start AS win, row_id AS seq FROM line_cells),
{append("appended", "raw_lines", "wh_customers", "wh_order_lines")}"""

SCAN_CUSTOMER_KEYS_SQL = "SELECT cpf, id AS customer_id FROM wh_customers"

ASSIGN_CUSTOMER_IDS_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE}, offers AS (SELECT *, batch_start AS win, row_id AS seq FROM customer_cells),
{upsert("merged", "offers", "wh_customers")}
SELECT cpf, id, first_win AS first_batch FROM merged WHERE first_win IS NOT NULL"""

RESOLVE_CUSTOMER_ID_SQL = (
    f"{WITH_RESOLVED_LINES} SELECT row_id, cpf, customer_id FROM resolved"
)

UNMATCHED_CUSTOMERS_SQL = f"{WITH_RESOLVED_LINES} SELECT row_id, order_id, item_pos, cpf FROM resolved WHERE customer_id IS NULL"

COUNT_UNMATCHED_LINES_SQL = f"""{WITH_RESOLVED_LINES}
SELECT batch_start, count(*) AS lines, count(*) - count(customer_id) AS unmatched_lines FROM resolved GROUP BY ALL"""

PROJECT_FACT_COLUMNS_SQL = f"""{WITH_RESOLVED_LINES}
SELECT row_id, {", ".join(RESOLVED_FILE_COLUMNS)} FROM resolved"""

KIT_EXISTS_SQL = f"""
WITH {CLEANED_LINES_CTE} SELECT row_id, kit_sku, kit_sku IN (SELECT sku FROM wh_kits) AS kit_exists
FROM line_cells WHERE kit_sku IS NOT NULL"""

ASSIGN_LINE_IDS_SQL = (
    f"{WITH_APPENDED_LINES} SELECT row_id, order_id, item_pos, id FROM appended"
)

APPEND_ORDER_LINES_SQL = f"{WITH_APPENDED_LINES} SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST} FROM appended"

SEED_UNKNOWN_PRODUCT_SQL = """
FROM wh_products UNION ALL SELECT 'UNKNOWN', 'UNKNOWN' WHERE 'UNKNOWN' NOT IN (SELECT sku FROM wh_products)"""

INSERT_PRODUCTS_SQL = f"""
WITH {catalog()} FROM wh_products
UNION ALL SELECT sku, name FROM found_products ANTI JOIN wh_products USING (sku)
WHERE length(sku) <= 100 AND coalesce(length(name), 0) <= 100"""

INSERT_KITS_SQL = f"""
WITH {catalog()} FROM wh_kits
UNION ALL SELECT sku, name FROM sellables ANTI JOIN wh_kits USING (sku)
WHERE length(sku) <= 100 AND coalesce(length(name), 0) <= 300
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source, row_id) = 1"""

INSERT_KIT_CONTENTS_SQL = f"""
WITH {catalog()} FROM wh_kits_content
UNION ALL SELECT kit_sku, product_sku, quantity FROM edges ANTI JOIN wh_kits_content USING (kit_sku, product_sku)
WHERE length(kit_sku) <= 100 AND length(product_sku) <= 100 AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY kit_sku, product_sku ORDER BY source, row_id, token_pos) = 1"""

WRITE_JDBC_SQL = "SELECT id, name, email, cpf, phone FROM wh_customers"
