"""DuckDB SQL for the table statistics of a newly bootstrapped warehouse."""

from kitledger.defaults import HISTORY_START
from kitledger.plans.catalog_loads_sql import build_new_rows_ctes
from kitledger.plans.order_loads_sql import CREATION_WEEK_EXPR, PREVIOUS_DAY_EXPR
from kitledger.sql_fragments import FEED_CTE, build_page_load_ctes

UNNAMED_COUNT_SQL = "count(*) FILTER (coalesce(name, '') = '')"

WAREHOUSE_BOOTSTRAP_SQL = f"""
WITH {FEED_CTE},
no_rows AS (
    SELECT 0::BIGINT AS id, 0::BIGINT AS order_id, 0 AS item_pos, '' AS cpf, '' AS name, '' AS email,
        '' AS phone, '' AS sku, '' AS kit_sku, '' AS product_sku
    WHERE false),
seed AS (SELECT 'UNKNOWN' AS sku, 'UNKNOWN' AS name),
{build_new_rows_ctes("seed", "no_rows", "no_rows")},
{build_page_load_ctes("history", f"DATE '{HISTORY_START}' AND {PREVIOUS_DAY_EXPR} - 1", CREATION_WEEK_EXPR, "no_rows", "no_rows")},
{build_page_load_ctes("daily", f"{PREVIOUS_DAY_EXPR} AND {PREVIOUS_DAY_EXPR}", PREVIOUS_DAY_EXPR, "history_customers", "history_lines")},
all_lines AS (FROM history_lines UNION ALL FROM daily_lines),
all_kits AS (
    FROM new_kits
    UNION SELECT kit_sku, '' FROM all_lines ANTI JOIN new_kits ON kit_sku = sku WHERE kit_sku IS NOT NULL)
SELECT 'orders' AS table_name, count(*) AS row_count, NULL::BIGINT AS unnamed,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS line_value,
    coalesce(max(id), 0) AS max_id
FROM all_lines
UNION ALL SELECT 'customers', count(*), {UNNAMED_COUNT_SQL}, NULL, NULL, coalesce(max(id), 0) FROM daily_customers
UNION ALL SELECT 'products', count(*), {UNNAMED_COUNT_SQL}, NULL, NULL, NULL FROM (FROM seed UNION ALL FROM new_products)
UNION ALL SELECT 'kits', count(*), {UNNAMED_COUNT_SQL}, NULL, NULL, NULL FROM all_kits
UNION ALL SELECT 'kits_content', count(*), NULL, coalesce(sum(quantity), 0)::BIGINT, NULL, NULL
FROM new_contents"""
