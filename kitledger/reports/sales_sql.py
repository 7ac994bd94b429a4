"""The sales reports in DuckDB SQL."""

from kitledger.sql_fragments import MONEY_COLUMNS, STORED_LINES_CTE, code, tag

MONEY_SELECT_LIST = ", ".join(MONEY_COLUMNS)

ORDER_HEADERS_SQL = f"""
WITH {STORED_LINES_CTE},
counts AS (
    SELECT order_id, count(*) AS lines, sum(quantity)::BIGINT AS units, count(DISTINCT kit_sku) AS kits
    FROM distinct_lines GROUP BY order_id),
conflicts AS (
    SELECT order_id, count(*) > 1 AS conflicting
    FROM (SELECT DISTINCT order_id, {MONEY_SELECT_LIST} FROM stored_lines) GROUP BY order_id)
SELECT order_id, order_date, customer_id, payment_method, {MONEY_SELECT_LIST}, lines, units, kits, conflicting
FROM stored_orders JOIN counts USING (order_id) JOIN conflicts USING (order_id)"""

DAILY_REVENUE_SQL = f"""
WITH {STORED_LINES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE
        AS order_day
    FROM stored_orders),
days AS (
    SELECT order_day, count(order_id) AS orders, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(total_shipment), 0)::DECIMAL(20, 2) AS shipping,
        coalesce(sum(coupom_value), 0)::DECIMAL(20, 2) AS discount
    FROM calendar LEFT JOIN stored_orders ON order_date::DATE = order_day GROUP BY order_day)
SELECT *, (sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day))::DECIMAL(20, 2)
        AS revenue_mtd
FROM days"""

UTM_REVENUE_ROLLUP_SQL = f"""
WITH {STORED_LINES_CTE},
tagged AS (
    SELECT {tag("utm_source")} AS utm_source, {tag("utm_medium")} AS utm_medium,
        {tag("utm_campaign")} AS utm_campaign, customer_id, total_value
    FROM stored_orders)
SELECT (3 - grouping(utm_source) - grouping(utm_medium) - grouping(utm_campaign))::INTEGER AS depth,
    utm_source, utm_medium, utm_campaign, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
    sum(total_value)::DECIMAL(20, 2) AS revenue
FROM tagged GROUP BY ROLLUP (utm_source, utm_medium, utm_campaign) HAVING count(*) > 0"""

COUPON_PERFORMANCE_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT {code("coupom_code")} AS coupon, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
    count(*) FILTER (nth = 1) AS first_orders, coalesce(sum(coupom_value), 0)::DECIMAL(20, 2) AS discount,
    sum(total_value)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(coupom_value), 0)::DOUBLE / nullif(sum(total_product), 0)::DOUBLE AS discount_rate
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS nth
    FROM stored_orders)
GROUP BY coupon"""

PAYMENT_INSTALLMENT_MIX_SQL = f"""
WITH {STORED_LINES_CTE},
methods AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, payment_method,
        count(*) FILTER (transaction_installments = 1) AS at_once,
        count(*) FILTER (transaction_installments BETWEEN 2 AND 6) AS up_to_six,
        count(*) FILTER (transaction_installments >= 7) AS over_six,
        count(*) FILTER (transaction_installments IS NULL OR transaction_installments < 1) AS unstated,
        sum(total_value)::DECIMAL(20, 2) AS revenue,
        sum(transaction_value - total_value)::DECIMAL(20, 2) AS surcharge
    FROM stored_orders GROUP BY ALL)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS revenue_share
FROM methods"""

STATE_SHIPPING_SUMMARY_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT year(order_date)::INTEGER AS order_year, {code("delivery_state")} AS delivery_state,
    count(*) AS orders, count(*) FILTER (total_shipment = 0) AS free_orders,
    sum(total_shipment)::DECIMAL(20, 2) AS shipping,
    quantile_disc(total_shipment, 0.5) FILTER (total_shipment > 0) AS median_charge,
    sum(total_shipment)::DOUBLE / nullif(sum(total_product), 0)::DOUBLE AS shipping_ratio
FROM stored_orders GROUP BY 1, 2"""
