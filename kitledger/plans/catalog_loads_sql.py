"""DuckDB SQL for the rows inserted by a catalog load."""

from kitledger.defaults import MAIN_STORE
from kitledger.sql_fragments import catalog


def build_new_rows_ctes(
    products_table: str, kits_table: str, contents_table: str
) -> str:
    """Build the `new_products`, `new_kits` and `new_contents` CTEs against the given existing tables."""
    return f"""{catalog(f"store = '{MAIN_STORE}'")},
new_products AS (
    SELECT sku, name FROM found_products ANTI JOIN {products_table} USING (sku)
    WHERE length(sku) <= 100 AND coalesce(length(name), 0) <= 100),
new_kits AS (
    SELECT sku, name FROM sellables ANTI JOIN {kits_table} USING (sku)
    WHERE length(sku) <= 100 AND coalesce(length(name), 0) <= 300
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source, row_id) = 1),
new_contents AS (
    SELECT kit_sku, product_sku, quantity FROM edges ANTI JOIN {contents_table} USING (kit_sku, product_sku)
    WHERE quantity > 0
        AND kit_sku IN (SELECT sku FROM {kits_table} UNION SELECT sku FROM new_kits)
        AND product_sku IN (SELECT sku FROM {products_table} UNION SELECT sku FROM new_products)
    QUALIFY row_number() OVER (PARTITION BY kit_sku, product_sku ORDER BY source, row_id, token_pos) = 1)"""


CATALOG_LOAD_SQL = f"""
WITH {build_new_rows_ctes("wh_products", "wh_kits", "wh_kits_content")}
SELECT 'kits_content' AS table_name, kit_sku AS sku, product_sku, NULL::VARCHAR AS name, quantity
FROM new_contents
UNION ALL SELECT 'kits', sku, NULL, name, NULL FROM new_kits
UNION ALL SELECT 'products', sku, NULL, name, NULL FROM new_products"""
