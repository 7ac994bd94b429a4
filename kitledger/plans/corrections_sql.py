"""DuckDB SQL for the lines changed by order corrections."""

from kitledger.sql_fragments import (
    FEED_CTE,
    MONEY_COLUMNS,
    STORED_LINES_CTE,
    VALID_LINE_PREDICATE,
    typed,
)

CORRECTABLE_COLUMNS = ("kit_sku", "quantity", *MONEY_COLUMNS)

APPLY_ORDER_CORRECTIONS_SQL = f"""
WITH {FEED_CTE}, {STORED_LINES_CTE},
latest AS (
    SELECT * FROM ({typed("(SELECT *, NULL::VARCHAR AS quantity FROM feed_orders)")})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY page_id DESC, order_pos DESC) = 1),
owned AS (
    SELECT order_id, page_id, order_pos, status_alias AS alias, o.customer_id
    FROM latest JOIN stored_orders o USING (order_id) JOIN wh_customers c ON c.id = o.customer_id
    WHERE c.cpf = latest.cpf),
wanted AS (
    SELECT * FROM ({typed("feed_lines")}) JOIN owned USING (order_id, page_id, order_pos) WHERE alias = 'paid'
    QUALIFY bool_and(coalesce({VALID_LINE_PREDICATE}, false)) OVER (PARTITION BY order_id))
SELECT id, 'removed' AS action, order_id, item_pos, customer_id, {", ".join(CORRECTABLE_COLUMNS)}
FROM wh_order_lines ANTI JOIN wanted USING (order_id, item_pos)
WHERE order_id IN (SELECT order_id FROM wanted UNION SELECT order_id FROM owned WHERE alias = 'cancelled')
UNION ALL SELECT id, 'updated', order_id, item_pos, s.customer_id, {", ".join(f"w.{name}" for name in CORRECTABLE_COLUMNS)}
FROM wh_order_lines s JOIN wanted w USING (order_id, item_pos)
WHERE {" OR ".join(f"w.{name} IS DISTINCT FROM s.{name}" for name in CORRECTABLE_COLUMNS)}
UNION ALL SELECT (SELECT max(id) FROM wh_order_lines) + row_number() OVER (ORDER BY order_id, item_pos),
    'added', order_id, item_pos, customer_id, {", ".join(CORRECTABLE_COLUMNS)}
FROM wanted ANTI JOIN wh_order_lines USING (order_id, item_pos)"""
