"""DuckDB SQL equivalents of the order loads. Each query returns the appended lines."""

from kitledger.defaults import HISTORY_START, RUN_DATE
from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    FEED_CTE,
    CLEANED_LINES_CTE,
    LINE_VALUE_SELECT_LIST,
    append,
    build_page_load_ctes,
    upsert,
)

PREVIOUS_DAY_EXPR = f"DATE '{RUN_DATE}' - 1"
CREATION_WEEK_EXPR = f"DATE '{HISTORY_START}' + ((created_at::DATE - DATE '{HISTORY_START}') // 7 * 7)::INTEGER"

DAILY_ORDERS_LOAD_SQL = f"""
WITH {FEED_CTE}, {build_page_load_ctes("daily", f"{PREVIOUS_DAY_EXPR} AND {PREVIOUS_DAY_EXPR}", PREVIOUS_DAY_EXPR)}
SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST} FROM daily_lines"""

BACKFILL_ORDERS_LOAD_SQL = f"""
WITH {FEED_CTE}, {build_page_load_ctes("history", f"DATE '{HISTORY_START}' AND {PREVIOUS_DAY_EXPR}", CREATION_WEEK_EXPR)}
SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST}, win AS batch_start, cpf,
    final_name AS name, final_email AS email, final_phone AS phone
FROM history_lines"""

STAGED_LOAD_WITH_RESTART_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE}, {CLEANED_LINES_CTE},
offers AS (SELECT *, batch_start AS win, row_id AS seq FROM customer_cells),
raw_lines AS (SELECT *, batch_start AS win, row_id AS seq FROM line_cells),
{upsert("merged", "offers", "wh_customers")},
{append("appended", "raw_lines", "merged", "wh_order_lines")}
SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST} FROM appended"""

PREFILTERED_FEED_LOAD_SQL = f"""
WITH {FEED_CTE},
delivered AS (
    SELECT page_id FROM answers JOIN announcements USING (fetch_id) WHERE page BETWEEN 1 AND total_pages
    QUALIFY count(*) OVER (PARTITION BY fetch_id) = total_pages),
raw_lines AS (SELECT *, seq AS win FROM feed_lines SEMI JOIN delivered USING (page_id)),
offers AS (
    SELECT * REPLACE (DATE '1970-01-01' + seq::INTEGER AS win) FROM raw_lines
    QUALIFY seq = min(seq) OVER (PARTITION BY batch_start, batch_end, cpf)),
{upsert("merged", "offers", "wh_customers")},
{append("appended", "raw_lines", "merged", "wh_order_lines")}
SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST}, fetch_id, cpf,
    final_name AS name, final_email AS email, final_phone AS phone
FROM appended"""
