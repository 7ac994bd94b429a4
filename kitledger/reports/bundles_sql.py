"""DuckDB SQL equivalents of the market basket reports."""

BASKETS_CTE = """
items AS (SELECT DISTINCT order_id, kit_sku FROM wh_order_lines WHERE order_id IS NOT NULL AND kit_sku IS NOT NULL),
everything AS (SELECT count(DISTINCT order_id) AS n FROM items)"""

KIT_PAIR_AFFINITY_SQL = f"""
WITH {BASKETS_CTE},
kits AS (SELECT kit_sku, count(*) AS baskets FROM items GROUP BY kit_sku),
pairs AS (
    SELECT a.kit_sku AS kit_a, b.kit_sku AS kit_b, count(*) AS together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.kit_sku < b.kit_sku GROUP BY ALL)
SELECT kit_a, kit_b, together, together / a.baskets AS confidence_a, together / b.baskets AS confidence_b,
    together * (SELECT n FROM everything) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN kits a ON a.kit_sku = kit_a JOIN kits b ON b.kit_sku = kit_b WHERE together >= 3"""

FREQUENT_KIT_SETS_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
enough AS (SELECT greatest(10, ceil(n / 2000)) AS baskets FROM everything),
held (order_id, kits) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM items
    UNION ALL
    SELECT order_id, list_append(kits, kit_sku) FROM held JOIN items USING (order_id)
    WHERE len(kits) = 0 OR kit_sku > kits[-1]
    QUALIFY count(*) OVER (PARTITION BY kits, kit_sku) >= (SELECT baskets FROM enough))
SELECT array_to_string(kits, ',') AS kit_set, len(kits)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM everything) AS support
FROM held WHERE len(kits) > 0 GROUP BY kits"""
