"""DuckDB SQL implementations of the product reports."""

from kitledger.sql_fragments import STORED_LINES_CTE, code

DEMAND_CTE = f"""{STORED_LINES_CTE},
demand AS (
    SELECT order_id, order_date, product_sku, l.quantity::BIGINT * coalesce(c.quantity, 1) AS units
    FROM distinct_lines l LEFT JOIN wh_kits_content c USING (kit_sku))"""

MONTHLY_PRODUCT_DEMAND_SQL = f"""
WITH {DEMAND_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, product_sku, name AS product_name,
    sum(units)::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM demand LEFT JOIN wh_products ON sku = product_sku GROUP BY ALL"""

PRODUCT_REVENUE_ALLOCATION_SQL = f"""
WITH {DEMAND_CTE},
shares AS (
    SELECT product_sku, units,
        total_product::DOUBLE * units / nullif(sum(units) OVER (PARTITION BY order_id), 0) AS share
    FROM demand JOIN stored_orders USING (order_id))
SELECT product_sku, sum(units)::BIGINT AS units, coalesce(sum(share), 0) AS revenue FROM shares GROUP BY ALL"""

TOP_KITS_PER_STATE_SQL = f"""
WITH {STORED_LINES_CTE},
sold AS (
    SELECT year(order_date)::INTEGER AS order_year, {code("delivery_state")} AS delivery_state, kit_sku,
        sum(quantity)::BIGINT AS units
    FROM distinct_lines WHERE kit_sku IS NOT NULL GROUP BY 1, 2, 3)
SELECT order_year, delivery_state,
    (row_number() OVER (PARTITION BY order_year, delivery_state ORDER BY units DESC, kit_sku))::INTEGER AS place,
    kit_sku, name AS kit_name, units
FROM sold LEFT JOIN wh_kits ON sku = kit_sku QUALIFY place <= 5"""

PRODUCT_REPURCHASE_INTERVALS_SQL = f"""
WITH {STORED_LINES_CTE},
bought AS (
    SELECT DISTINCT customer_id, product_sku, order_date::DATE AS order_day
    FROM stored_lines JOIN wh_kits_content USING (kit_sku)),
waits AS (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id, product_sku ORDER BY order_day) AS gap
    FROM bought)
SELECT product_sku, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers, count(gap) AS gaps,
    avg(gap) AS mean_days, quantile_disc(gap, 0.5)::INTEGER AS median_days
FROM waits GROUP BY product_sku"""

KIT_ABC_CLASSES_SQL = f"""
WITH {STORED_LINES_CTE},
sold AS (
    SELECT kit_sku, sum(quantity)::BIGINT AS units FROM distinct_lines
    WHERE kit_sku IS NOT NULL AND quantity >= 1 GROUP BY kit_sku),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(units) OVER best AS so_far, sum(units) OVER () AS everything
    FROM sold WINDOW best AS (ORDER BY units DESC, kit_sku))
SELECT kit_sku, units, place, so_far / everything AS cumulative_share,
    CASE WHEN so_far - units < 0.80 * everything THEN 'A'
        WHEN so_far - units < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
