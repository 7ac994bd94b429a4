"""DuckDB SQL implementations of the customer reports."""

from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    STORED_LINES_CTE,
    VALID_CUSTOMER_PREDICATE,
    extract_digits,
    tag,
)

CUSTOMER_CONTACT_HISTORY_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE},
firsts AS (
    SELECT *, to_json([name, email, phone]) AS details FROM customer_cells WHERE {VALID_CUSTOMER_PREDICATE}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY cpf, batch_start)),
changes AS (
    FROM firsts QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY cpf ORDER BY batch_start))
SELECT cpf, (row_number() OVER by_date)::INTEGER AS version, name, email, phone, batch_start AS valid_from,
    lead(batch_start) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY cpf ORDER BY batch_start)"""

CUSTOMER_RFM_SQL = f"""
WITH {STORED_LINES_CTE},
buyers AS (
    SELECT customer_id, count(*) AS orders, sum(total_value) AS spend,
        ((SELECT max(order_date)::DATE FROM stored_orders) - max(order_date)::DATE)::INTEGER AS recency_days
    FROM stored_orders WHERE customer_id IN (SELECT id FROM wh_customers) GROUP BY customer_id),
scored AS (
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM buyers)
SELECT id AS customer_id, coalesce(orders, 0) AS orders, coalesce(spend, 0)::DECIMAL(20, 2) AS spend,
    recency_days, r_score, f_score, m_score
FROM wh_customers LEFT JOIN scored ON id = customer_id"""

COHORT_RETENTION_SQL = f"""
WITH {STORED_LINES_CTE},
members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM stored_orders GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_no,
        count(DISTINCT customer_id) AS buyers, sum(total_value)::DECIMAL(20, 2) AS revenue
    FROM stored_orders JOIN members USING (customer_id) GROUP BY ALL)
SELECT cohort_month, month_no, cohort_size, buyers, buyers / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no))::DOUBLE / cohort_size AS value_per_customer
FROM months JOIN sizes USING (cohort_month)"""

SOURCE_ATTRIBUTION_SQL = f"""
WITH {STORED_LINES_CTE},
traced AS (
    SELECT total_value, own, first_value(own IGNORE NULLS) OVER so_far AS earliest,
        last_value(own IGNORE NULLS) OVER so_far AS latest
    FROM (SELECT *, {tag("utm_source")} AS own FROM stored_orders)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
credits (utm_source, by_own, by_first, by_last) AS (
    SELECT own, total_value, 0, 0 FROM traced
    UNION ALL SELECT earliest, 0, total_value, 0 FROM traced
    UNION ALL SELECT latest, 0, 0, total_value FROM traced)
SELECT utm_source, sum(by_own)::DECIMAL(20, 2) AS own_revenue, sum(by_first)::DECIMAL(20, 2) AS first_revenue,
    sum(by_last)::DECIMAL(20, 2) AS last_revenue
FROM credits GROUP BY utm_source"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
held AS (
    SELECT id, unnest(['e' || {tag("email")}, 'p' || {extract_digits("phone")}, 'c' || {extract_digits("cpf")}]) AS value
    FROM wh_customers),
ties AS (SELECT id, min(id) OVER (PARTITION BY value) AS other FROM held WHERE value IS NOT NULL),
links AS (FROM ties UNION SELECT other, id FROM ties),
lowest (id, cluster_id) USING KEY (id) AS (
    SELECT id, id FROM wh_customers
    UNION ALL
    SELECT known.id, min(changed.cluster_id)
    FROM lowest changed JOIN links USING (id) JOIN recurring.lowest known ON known.id = links.other
    WHERE changed.cluster_id < known.cluster_id GROUP BY known.id)
SELECT id AS customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest"""
