"""DuckDB SQL equivalents of the reports returned by the repair jobs."""

from kitledger.reports.catalog_sql import CATALOG_DRIFT_SQL, MATCH_INFERRED_KITS_SQL
from kitledger.sql_fragments import (
    CLEANED_LINES_CTE,
    STORED_LINES_CTE,
    catalog,
    extract_digits,
    upper,
)

REMOVE_RELOADED_LINES_SQL = f"""
WITH {STORED_LINES_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (kept) AS kept_lines, sum(if(kept, quantity, 0))::BIGINT AS kept_units,
    count(*) FILTER (NOT kept) AS removed_lines, sum(if(kept, 0, quantity))::BIGINT AS removed_units
FROM (SELECT *, order_id IS NULL OR id IN (SELECT id FROM distinct_lines) AS kept FROM stored_lines)
GROUP BY ALL"""

MERGE_CPF_VARIANTS_SQL = f"""
SELECT id AS merged_id, min(id) OVER (PARTITION BY cpf_digits) AS survivor_id, cpf_digits,
    (SELECT count(*) FROM wh_order_lines WHERE customer_id = c.id) AS moved_lines
FROM (SELECT id, {extract_digits("cpf")} AS cpf_digits FROM wh_customers) c
WHERE cpf_digits IS NOT NULL QUALIFY merged_id <> survivor_id"""

NAME_INFERRED_KITS_SQL = f"""
WITH {CLEANED_LINES_CTE},
elected AS (
    SELECT kit_sku AS sku, kit_name, count(*) AS votes, sum(count(*)) OVER (PARTITION BY kit_sku) AS all_votes
    FROM line_cells WHERE length(kit_name) <= 300 GROUP BY kit_sku, kit_name
    QUALIFY row_number() OVER (PARTITION BY kit_sku ORDER BY count(*) DESC, kit_name) = 1)
SELECT sku, coalesce(kit_name, name) AS name, coalesce(votes, 0) AS votes,
    coalesce(all_votes, 0)::BIGINT AS all_votes
FROM wh_kits k LEFT JOIN elected USING (sku) WHERE coalesce(k.name, '') = ''"""

LISTED_SKUS_QUERY = "SELECT sku FROM (SELECT sku FROM kit_cells UNION SELECT sku FROM product_cells) WHERE sku IS NOT NULL"

MERGE_MISTYPED_KITS_SQL = f"""
WITH {catalog()},
spellings AS (SELECT {upper("sku")} AS form, count(*) AS n FROM wh_kits WHERE name IS DISTINCT FROM '' GROUP BY form)
SELECT sku, match_sku, (SELECT count(*) FROM wh_order_lines WHERE kit_sku = sku) AS moved_lines
FROM ({MATCH_INFERRED_KITS_SQL}) LEFT JOIN spellings ON form = {upper("sku")}
WHERE (n = 1 OR matches = 1) AND sku NOT IN (SELECT kit_sku FROM wh_kits_content UNION {LISTED_SKUS_QUERY})"""

SYNC_KIT_CONTENTS_SQL = f"""
WITH {catalog()},
doubts AS (
    SELECT kit_sku, min(CASE WHEN token IS NULL THEN 'missing_composition' WHEN token = '' THEN 'empty_token'
        WHEN product_sku IS NULL THEN 'missing_sku' WHEN t.quantity IS NULL THEN 'bad_quantity'
        WHEN t.quantity <= 0 THEN 'range' WHEN greatest(length(kit_sku), length(product_sku)) > 100 THEN 'too_long'
        WHEN w.quantity IS NULL AND product_sku NOT IN ({LISTED_SKUS_QUERY}) THEN 'unlisted_component' END) AS held_back
    FROM tokens t LEFT JOIN wh_kits_content w USING (kit_sku, product_sku) WHERE source = 'kit' GROUP BY kit_sku),
found AS (FROM ({CATALOG_DRIFT_SQL}) JOIN doubts USING (kit_sku)),
changes AS (FROM found WHERE held_back IS NULL),
synced AS (
    SELECT kit_sku, quantity FROM wh_kits_content ANTI JOIN changes USING (kit_sku, product_sku)
    UNION ALL SELECT kit_sku, sheet_quantity FROM changes WHERE drift <> 'removed')
SELECT kit_sku, held_back, n AS changes, count(*) AS components, sum(quantity)::BIGINT AS units
FROM (SELECT kit_sku, held_back, count(*) AS n FROM found GROUP BY ALL) JOIN synced USING (kit_sku)
GROUP BY ALL"""
