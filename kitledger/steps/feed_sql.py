"""DuckDB SQL equivalents of the steps that process raw order pages."""

from kitledger.sql_fragments import (
    FEED_CTE,
    ORDER_FILE_SELECT_LIST,
    WINDOW_LABEL_EXPR,
    integer,
    json_scalar,
    parse_timestamp,
)

ORDER_COUNT = "json_array_length(document, '$.data')::INTEGER"
SELECT_ORDER_KEYS = f"WITH {FEED_CTE} SELECT page_id, order_pos"

SCAN_ORDER_PAGES_SQL = f"""
WITH {FEED_CTE} SELECT fetch_id, page, total_pages, page_id, {ORDER_COUNT} AS order_count
FROM answers JOIN announcements USING (fetch_id) WHERE page BETWEEN 1 AND total_pages"""

BATCH_LABEL_SQL = f"""
SELECT batch_start, batch_end, {WINDOW_LABEL_EXPR} AS batch_label, count(*) AS pages FROM order_pages GROUP BY ALL"""

PREVIOUS_DAY_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, landed_at::DATE - 1 AS due_day, (due_day - batch_end)::INTEGER AS days_late FROM landings"""

PARSE_ORDER_JSON_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, readable, CASE WHEN readable AND announced >= 1 THEN announced END AS total_pages,
    CASE WHEN readable THEN {ORDER_COUNT} END AS order_count
FROM (SELECT *, {integer(json_scalar("document", "meta.pagination.total_pages"))} AS announced FROM landings)"""

EXPLODE_ORDERS_SQL = (
    f"{SELECT_ORDER_KEYS}, order_id, len(items)::INTEGER AS item_count FROM feed_orders"
)

FILTER_PAID_SQL = f"{SELECT_ORDER_KEYS}, order_id, status FROM feed_orders WHERE status_alias = 'paid'"

FILTER_CREATED_RANGE_SQL = f"""{SELECT_ORDER_KEYS}, order_id, created_at::DATE AS created_on
FROM feed_orders WHERE created_on BETWEEN batch_start AND batch_end"""

FLATTEN_ORDER_HEADER_SQL = f"""{SELECT_ORDER_KEYS}, name, email, phone, cpf, order_id, order_date, status,
    payment_method, total_value, total_product, total_shipment, delivery_state, utm_source, utm_medium,
    utm_campaign, transaction_installments, transaction_value, coupom_code, coupom_value
FROM feed_orders"""

FIRST_TRANSACTION_AND_PAYMENT_SQL = f"""
{SELECT_ORDER_KEYS}, order_date, transaction_installments, transaction_value, payment_method FROM feed_orders"""

OPTIONAL_COUPON_CODE_SQL = f"{SELECT_ORDER_KEYS}, coupom_code FROM feed_orders"

ORDER_TIMESTAMP_SQL = f"{SELECT_ORDER_KEYS}, order_date AS sent, {parse_timestamp('order_date')} AS instant FROM feed_orders"

EXPLODE_ORDER_ITEMS_SQL = f"{SELECT_ORDER_KEYS}, item_pos, order_id, kit_sku, kit_name, quantity FROM feed_lines"

DROP_CONTACT_COLUMNS_SQL = (
    f"{SELECT_ORDER_KEYS}, item_pos, {ORDER_FILE_SELECT_LIST} FROM paid_lines"
)

PROJECT_CUSTOMERS_SQL = (
    f"{SELECT_ORDER_KEYS}, item_pos, name, phone, email, cpf FROM paid_lines"
)

FIRST_CUSTOMER_PER_BATCH_SQL = f"""
WITH {FEED_CTE} SELECT batch_start, page_id, order_pos, item_pos, name, phone, email, cpf
FROM paid_lines QUALIFY seq = min(seq) OVER (PARTITION BY batch_start, cpf)"""
