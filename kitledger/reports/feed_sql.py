"""DuckDB SQL implementations of the feed reports."""

from kitledger.defaults import HISTORY_START, RUN_DATE
from kitledger.sql_fragments import (
    FEED_CTE,
    STORED_LINES_CTE,
    VALID_LINE_PREDICATE,
    WINDOW_LABEL_EXPR,
    integer,
    money,
    typed,
)

OCCURRENCES_CTE = f"""{FEED_CTE},
appearances AS (
    FROM (SELECT * REPLACE ({integer("order_id", "BIGINT")} AS order_id) FROM feed_orders)
    WHERE order_id IS NOT NULL)"""

WEEKLY_BATCHES_SQL = f"""
WITH {STORED_LINES_CTE},
weeks AS (
    SELECT range::DATE AS batch_start, least(batch_start + 6, DATE '{RUN_DATE}' - 1) AS batch_end
    FROM range(DATE '{HISTORY_START}', DATE '{RUN_DATE}', INTERVAL 7 DAY))
SELECT batch_start, batch_end, {WINDOW_LABEL_EXPR} AS batch_label,
    (SELECT count(*) FROM order_pages p WHERE p.batch_start BETWEEN w.batch_start AND w.batch_end)
        AS landed_pages,
    count(id) AS stored_lines,
    (batch_end - batch_start + 1 - count(DISTINCT order_date::DATE))::INTEGER AS empty_days
FROM weeks w LEFT JOIN stored_lines ON order_date::DATE BETWEEN batch_start AND batch_end
GROUP BY batch_start, batch_end"""

FEED_WAREHOUSE_RECONCILIATION_SQL = f"""
WITH {OCCURRENCES_CTE}, {STORED_LINES_CTE},
latest AS (
    SELECT order_id, status_alias IS NOT DISTINCT FROM 'paid' AS paid, {money("total_value")} AS feed_total,
        len(items)::INTEGER AS feed_lines
    FROM appearances QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY page_id DESC, order_pos DESC) = 1),
loaded AS (
    SELECT order_id, arg_min(total_value, id) AS stored_total, count(*)::INTEGER AS stored_lines
    FROM distinct_lines GROUP BY order_id)
SELECT order_id,
    CASE WHEN paid AND feed_lines > 0 AND stored_lines IS NULL THEN 'not_loaded'
        WHEN NOT paid AND stored_lines IS NOT NULL THEN 'no_longer_paid'
        WHEN paid AND stored_lines IS NOT NULL
            AND (feed_total IS DISTINCT FROM stored_total OR feed_lines <> stored_lines) THEN 'changed'
    END AS finding,
    feed_total, stored_total, feed_lines, stored_lines
FROM latest LEFT JOIN loaded USING (order_id) WHERE finding IS NOT NULL"""

ORDER_STATUS_CHANGES_SQL = f"""
WITH {OCCURRENCES_CTE},
steps AS (
    SELECT order_id, row_number() OVER seen AS nth, lag(status_alias) OVER seen AS old_alias,
        status_alias AS new_alias, lag(landed_at) OVER seen AS last_seen_at, landed_at AS changed_at
    FROM appearances WINDOW seen AS (PARTITION BY order_id ORDER BY landed_at, page_id, order_pos))
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY nth))::INTEGER AS change_no,
    old_alias, new_alias, last_seen_at, changed_at
FROM steps WHERE nth > 1 AND old_alias IS DISTINCT FROM new_alias"""

LINE_OUTCOMES = (
    "unpaid",
    "outside_window",
    "rejected",
    "repeated",
    "stored",
    "pending",
)

LANDED_LINE_AUDIT_SQL = f"""
WITH {FEED_CTE},
screened AS (
    SELECT *, CASE WHEN status_alias IS DISTINCT FROM 'paid' THEN 'unpaid'
        WHEN (created_at::DATE BETWEEN batch_start AND batch_end) IS NOT TRUE THEN 'outside_window'
        WHEN (order_id IS NOT NULL AND {VALID_LINE_PREDICATE}) IS NOT TRUE THEN 'rejected' END AS excluded
    FROM ({typed("feed_lines")})),
fates AS (
    SELECT batch_start, batch_end, CASE WHEN excluded IS NOT NULL THEN excluded
        WHEN seq > min(seq) OVER (PARTITION BY excluded, order_id, item_pos) THEN 'repeated'
        WHEN EXISTS (FROM wh_order_lines w WHERE w.order_id = s.order_id AND w.item_pos = s.item_pos) THEN 'stored'
        ELSE 'pending' END AS fate
    FROM screened s)
SELECT batch_start, batch_end, {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in LINE_OUTCOMES)}
FROM fates GROUP BY ALL"""

REFETCH_PLAN_SQL = f"""
WITH {FEED_CTE},
complete AS (
    SELECT fetch_id FROM answers JOIN announcements USING (fetch_id) WHERE page BETWEEN 1 AND total_pages
    GROUP BY fetch_id, total_pages HAVING count(*) = total_pages),
missing AS (
    SELECT range::DATE AS lost, (lost - DATE '{HISTORY_START}') // 7 AS week_no,
        lost - (row_number() OVER (ORDER BY range))::INTEGER AS run
    FROM range(DATE '{HISTORY_START}', DATE '{RUN_DATE}', INTERVAL 1 DAY)
    WHERE NOT EXISTS (FROM landings SEMI JOIN complete USING (fetch_id) WHERE range BETWEEN batch_start AND batch_end))
SELECT min(lost) AS batch_start, max(lost) AS batch_end FROM missing GROUP BY week_no, run"""
