"""DuckDB SQL implementations of the catalog reports."""

from kitledger.sql_fragments import catalog, upper

SELLABLE_CATALOG_SQL = f"WITH {catalog()} FROM sellables"

KIT_BILL_OF_MATERIALS_SQL = f"WITH {catalog()} FROM edges"

RECONCILE_PRODUCTS_SQL = f"WITH {catalog()} FROM found_products"

COMPOSITION_REJECTS_SQL = f"""
WITH {catalog()}
SELECT row_id, token_pos, store, kit_sku, token,
    CASE WHEN token IS NULL THEN 'missing_composition' WHEN token = '' THEN 'empty_token'
        WHEN product_sku IS NULL THEN 'missing_sku' WHEN quantity IS NULL THEN 'bad_quantity'
        ELSE 'range' END AS rule
FROM tokens WHERE source = 'kit' AND coalesce(quantity, 0) <= 0"""

CATALOG_DRIFT_SQL = f"""
WITH {catalog()},
sheet AS (
    FROM edges WHERE source = 'kit' AND kit_sku IS NOT NULL AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY kit_sku, product_sku ORDER BY row_id, token_pos) = 1)
SELECT kit_sku, product_sku,
    CASE WHEN w.quantity IS NULL THEN 'added' WHEN s.quantity IS NULL THEN 'removed' ELSE 'quantity' END AS drift,
    s.quantity AS sheet_quantity, w.quantity AS stored_quantity
FROM sheet s FULL JOIN wh_kits_content w USING (kit_sku, product_sku)
WHERE s.quantity IS DISTINCT FROM w.quantity
    AND kit_sku IN (SELECT kit_sku FROM sheet INTERSECT SELECT kit_sku FROM wh_kits_content)"""

MATCH_INFERRED_KITS_SQL = f"""
WITH forms AS (SELECT sku, name, {upper("sku")} AS form FROM wh_kits),
compared AS (
    SELECT i.sku, c.sku AS listed, i.form AS a, c.form AS b
    FROM forms i JOIN forms c ON i.name = '' AND c.name IS DISTINCT FROM '' AND levenshtein(i.form, c.form) <= 4),
near AS (
    SELECT sku, listed, (a <> b)::INTEGER AS distance FROM compared
    WHERE a = b OR list_bool_or([
        a[:n] = b[:n] AND (a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:])
        FOR n IN range(length(a) + 1)]))
SELECT sku, first(listed ORDER BY distance, listed) AS match_sku, min(distance) AS distance,
    count(listed) AS matches
FROM wh_kits LEFT JOIN near USING (sku) WHERE name = '' GROUP BY sku"""

UNUSED_CATALOG_ENTRIES_SQL = """
WITH sold AS (SELECT kit_sku FROM wh_order_lines WHERE kit_sku IS NOT NULL)
SELECT 'product_in_no_kit' AS finding, sku, name FROM wh_products
WHERE sku NOT IN (SELECT product_sku FROM wh_kits_content)
UNION ALL SELECT 'product_never_sold', sku, name FROM wh_products
WHERE sku IN (SELECT product_sku FROM wh_kits_content
    EXCEPT SELECT product_sku FROM wh_kits_content SEMI JOIN sold USING (kit_sku))
UNION ALL SELECT 'kit_without_contents', sku, name FROM wh_kits
WHERE sku NOT IN (SELECT kit_sku FROM wh_kits_content)
UNION ALL SELECT 'kit_never_sold', sku, name FROM wh_kits WHERE sku NOT IN (FROM sold)"""

NESTED_KIT_EXPLOSION_SQL = """
WITH RECURSIVE
edges AS (FROM wh_kits_content WHERE kit_sku <> product_sku),
reach (kit_sku, sku) AS (
    SELECT kit_sku, product_sku FROM edges
    UNION SELECT r.kit_sku, e.product_sku FROM reach r JOIN edges e ON e.kit_sku = r.sku),
circular AS (SELECT DISTINCT kit_sku FROM reach WHERE sku IN (SELECT sku FROM reach WHERE kit_sku = sku)),
paths (kit_sku, product_sku, units, depth) AS (
    SELECT kit_sku, product_sku, quantity::HUGEINT, 1 FROM edges ANTI JOIN circular USING (kit_sku)
    UNION ALL
    SELECT p.kit_sku, e.product_sku, least(units * quantity, 1::HUGEINT << 63), depth + 1
    FROM paths p JOIN edges e ON e.kit_sku = p.product_sku)
SELECT kit_sku, product_sku, TRY_CAST(sum(units) AS BIGINT) AS units, max(depth) AS depth, false AS cyclic
FROM paths WHERE product_sku NOT IN (SELECT kit_sku FROM edges) GROUP BY kit_sku, product_sku
UNION ALL SELECT kit_sku, NULL, NULL, NULL, true FROM circular"""

SIMILAR_KITS_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY kit_sku) AS size FROM wh_kits_content QUALIFY size >= 2)
SELECT a.kit_sku AS kit_a, b.kit_sku AS kit_b, count(*)::INTEGER AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.product_sku = b.product_sku AND a.kit_sku < b.kit_sku
GROUP BY kit_a, kit_b, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""
