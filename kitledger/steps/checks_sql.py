"""DuckDB reference queries for the individual data quality checks on staged lines."""

from kitledger.plans.staged_sql import LINE_REJECT_REPORT_SQL
from kitledger.sql_fragments import CLEANED_LINES_CTE

CHECK_NOT_NULL_SQL = f"FROM ({LINE_REJECT_REPORT_SQL}) WHERE rule = 'not_null'"

CHECK_RANGES_SQL = f"FROM ({LINE_REJECT_REPORT_SQL}) WHERE rule = 'range'"

CHECK_WIDTHS_SQL = (
    f"FROM ({LINE_REJECT_REPORT_SQL}) WHERE rule IN ('too_long', 'unreadable')"
)

CHECK_UNIQUE_SQL = f"""
WITH {CLEANED_LINES_CTE}
SELECT order_id, item_pos, sum(n)::BIGINT AS copies, count(*) AS versions, min(first_row) AS first_id
FROM (SELECT * EXCLUDE (row_id), count(*) AS n, min(row_id) AS first_row FROM line_cells GROUP BY ALL)
WHERE order_id IS NOT NULL GROUP BY order_id, item_pos HAVING copies > 1"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH {CLEANED_LINES_CTE}
SELECT 'cpf' AS column_name, cpf AS value, count(*) AS lines
FROM line_cells ANTI JOIN wh_customers USING (cpf) WHERE cpf IS NOT NULL GROUP BY cpf
UNION ALL SELECT 'kit_sku', kit_sku, count(*)
FROM line_cells ANTI JOIN wh_kits ON sku = kit_sku WHERE kit_sku IS NOT NULL GROUP BY kit_sku"""

REJECT_REPORT_SQL = f"""
SELECT 'orders' AS table_name, concat(order_id, '|', item_pos) AS row_key,
    json_object('row_id', row_id)::VARCHAR AS source_row, column_name, rule, raw_value
FROM ({LINE_REJECT_REPORT_SQL}) JOIN staged_lines USING (row_id) WHERE rule <> 'unknown_customer'"""
