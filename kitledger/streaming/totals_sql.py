"""DuckDB SQL queries for the final aggregates of the order line streams."""

from kitledger.sql_fragments import STORED_LINES_CTE

STREAM_DAILY_REVENUE_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT order_date::DATE AS order_day, payment_method, count(*) AS orders,
    sum(total_value)::DECIMAL(20, 2) AS revenue, max(total_value) AS largest_order
FROM stored_orders GROUP BY ALL"""

STREAM_PRODUCT_DEMAND_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT date_trunc('week', order_date)::DATE AS week_start, product_sku,
    sum(l.quantity::BIGINT * coalesce(c.quantity, 1))::BIGINT AS units, count(*) AS lines
FROM stored_lines l LEFT JOIN wh_kits_content c USING (kit_sku) GROUP BY ALL"""
