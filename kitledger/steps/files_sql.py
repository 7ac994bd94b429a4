"""DuckDB SQL equivalents of the CSV read and write steps."""

from kitledger.plans.extracts_sql import EXTRACT_CUSTOMERS_SQL, EXTRACT_ORDER_LINES_SQL
from kitledger.plans.imports_sql import (
    KIT_TABS_QUERY,
    PRODUCT_TABS_QUERY,
    RECORDS_CTE,
    RESOLVED_RECORDS_QUERY,
    select_by_name,
    select_with_window,
)
from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.sql_fragments import (
    CLEANED_LINES_CTE,
    LINE_MAX_LENGTHS,
    MONEY_COLUMNS,
    ORDER_FILE_SELECT_LIST,
    WINDOW_LABEL_EXPR,
    cells,
    typed,
)

RESOLVED_FILE_SELECT_LIST = ", ".join(RESOLVED_FILE_COLUMNS)
SELECT_RECORD_KEYS = f"WITH {RECORDS_CTE} SELECT file_id, record_pos"

NORMALIZE_KIT_SHEET_SQL = (
    f"{SELECT_RECORD_KEYS}, sku, name, kit_composition FROM ({KIT_TABS_QUERY})"
)

NORMALIZE_PRODUCT_SHEET_SQL = (
    f"{SELECT_RECORD_KEYS}, sku, name FROM ({PRODUCT_TABS_QUERY})"
)

SCAN_CATALOG_CSV_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, count(*) AS records, count(sku) AS with_sku, count(name) AS with_name,
    count(kit_composition) AS with_kit_composition
FROM ({KIT_TABS_QUERY} UNION ALL BY NAME {PRODUCT_TABS_QUERY}) GROUP BY file_id"""

SCAN_CUSTOMERS_CSV_SQL = f"""
{SELECT_RECORD_KEYS}, name, phone, email, cpf FROM ({select_by_name("customers", CUSTOMER_FILE_COLUMNS)})"""

SCAN_ORDER_LINES_CSV_SQL = f"""
WITH {RECORDS_CTE}, raw_lines AS (SELECT *, order_date AS sent FROM ({select_by_name("orders", ORDER_FILE_COLUMNS)}))
SELECT file_id, record_pos, {ORDER_FILE_SELECT_LIST}
FROM (SELECT * REPLACE (sent AS order_date) FROM ({typed("raw_lines")}))"""

SCAN_RESOLVED_LINES_CSV_SQL = (
    f"{SELECT_RECORD_KEYS}, {RESOLVED_FILE_SELECT_LIST} FROM ({RESOLVED_RECORDS_QUERY})"
)

UNION_BATCHES_SQL = f"""
WITH {RECORDS_CTE} SELECT batch_start, batch_end, file_id, record_pos, order_id, cpf, kit_sku
FROM ({select_with_window("orders", ORDER_FILE_COLUMNS)})"""

MISSING_TEXT_TO_NULL_SQL = f"WITH {CLEANED_LINES_CTE} FROM line_cells"

MONEY_TO_DECIMAL_SQL = f"WITH {CLEANED_LINES_CTE} SELECT row_id, {', '.join(MONEY_COLUMNS)} FROM ({typed('line_cells')})"

WRITE_ORDER_LINES_CSV_SQL = f"""
SELECT {ORDER_FILE_SELECT_LIST}, page_id, order_pos, item_pos, batch_label
FROM ({cells(f"({EXTRACT_ORDER_LINES_SQL})", "cpf", "kit_name", *LINE_MAX_LENGTHS)})"""

WRITE_CUSTOMERS_CSV_SQL = f"""
SELECT name, phone, email, cpf, batch_label FROM ({cells(f"({EXTRACT_CUSTOMERS_SQL})", *CUSTOMER_FILE_COLUMNS)})"""

WRITE_RESOLVED_LINES_CSV_SQL = f"""
WITH {CLEANED_LINES_CTE} SELECT {RESOLVED_FILE_SELECT_LIST}, row_id, item_pos, {WINDOW_LABEL_EXPR} AS batch_label
FROM line_cells LEFT JOIN (SELECT cpf, id AS customer_id FROM wh_customers) USING (cpf)"""
