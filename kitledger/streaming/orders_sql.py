"""DuckDB SQL queries for the final results of the order page streams."""

from kitledger.sql_fragments import (
    FEED_CTE,
    LINE_VALUE_SELECT_LIST,
    build_page_load_ctes,
)

KNOWN_BY_WINDOW_CONDITION = "first_win IS NULL OR first_win <= win"

INCREMENTAL_ORDERS_STREAM_SQL = f"""
WITH {FEED_CTE}, {build_page_load_ctes("landed", "batch_start AND batch_end", "batch_start", condition=KNOWN_BY_WINDOW_CONDITION)}
SELECT id, order_id, item_pos, {LINE_VALUE_SELECT_LIST}, cpf, final_email AS email FROM landed_lines"""

STREAM_FETCH_COMPLETION_SQL = f"""
WITH {FEED_CTE},
fetches AS (SELECT fetch_id, count(*) AS landings FROM landings GROUP BY fetch_id),
progress AS (
    SELECT fetch_id, total_pages, (total_pages - count(*))::INTEGER AS missing_pages,
        max(landed_at) AS last_landing, sum(json_array_length(document, '$.data'))::BIGINT AS order_count
    FROM answers JOIN announcements USING (fetch_id) WHERE page BETWEEN 1 AND total_pages
    GROUP BY fetch_id, total_pages)
SELECT fetch_id, landings, total_pages, missing_pages,
    CASE WHEN missing_pages = 0 THEN last_landing END AS completed_at,
    CASE WHEN missing_pages = 0 THEN order_count END AS orders
FROM fetches LEFT JOIN progress USING (fetch_id)"""
