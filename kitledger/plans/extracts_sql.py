"""DuckDB SQL for the output of the jobs that process landed pages."""

from kitledger.sql_fragments import (
    FEED_CTE,
    ORDER_FILE_SELECT_LIST,
    WINDOW_LABEL_EXPR,
    integer,
    money,
    typed,
)

EXTRACT_ORDER_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, order_pos, item_pos, {WINDOW_LABEL_EXPR} AS batch_label, {ORDER_FILE_SELECT_LIST} FROM ({typed("paid_lines")})"""

EXTRACT_CUSTOMERS_SQL = f"""
WITH {FEED_CTE}
SELECT {WINDOW_LABEL_EXPR} AS batch_label, cpf, name, phone, email FROM paid_lines
QUALIFY seq = min(seq) OVER (PARTITION BY batch_start, batch_end, cpf)"""

PAGED_FEED_READ_SQL = f"""
WITH {FEED_CTE},
delivered AS (
    SELECT page_id FROM answers JOIN announcements USING (fetch_id) WHERE page BETWEEN 1 AND total_pages
    QUALIFY count(*) OVER (PARTITION BY fetch_id) = total_pages)
SELECT fetch_id, page, order_pos, {integer("order_id", "BIGINT")} AS order_id, created_at, status_alias, cpf,
    payment_method, coupom_code, {money("total_value")} AS total_value, len(items)::INTEGER AS item_count
FROM feed_orders SEMI JOIN delivered USING (page_id)"""

PAGE_QUARANTINE_SQL = rf"""
WITH {FEED_CTE}
SELECT page_id, fetch_id, page,
    CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN document IS NULL THEN 'not_json' ELSE 'no_data' END AS reason,
    coalesce(length(body), 0)::INTEGER AS body_length,
    EXISTS (FROM answers a WHERE a.fetch_id = l.fetch_id AND a.page = l.page) AS recovered
FROM landings l WHERE NOT readable"""
