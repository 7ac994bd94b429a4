"""DuckDB SQL equivalents of the catalog sheet steps."""

from kitledger.defaults import MAIN_STORE
from kitledger.sql_fragments import catalog

WITH_CATALOG = f"WITH {catalog()}"
SELECT_TOKEN_KEYS = f"{WITH_CATALOG} SELECT source, row_id, token_pos"

SELECT_STORE_CATALOG_SQL = f"{WITH_CATALOG} FROM sellables WHERE store = '{MAIN_STORE}'"

DROP_INCOMPLETE_PRODUCTS_SQL = f"{WITH_CATALOG} FROM listed_products"

SELF_COMPOSITION_SQL = f"{WITH_CATALOG} SELECT row_id, sku, '1 ' || sku AS kit_composition FROM listed_products"

UNION_KITS_AND_PRODUCTS_SQL = (
    f"{WITH_CATALOG} SELECT source, row_id, sku, name FROM sellables"
)

EXPLODE_COMPOSITION_SQL = f"{SELECT_TOKEN_KEYS}, kit_sku, typed FROM tokens"

STRIP_WHITESPACE_SQL = f"{SELECT_TOKEN_KEYS}, typed, token FROM tokens"

REJECT_EMPTY_TOKENS_SQL = f"{SELECT_TOKEN_KEYS}, kit_sku FROM tokens WHERE token = ''"

SPLIT_QUANTITY_AND_SKU_SQL = f"""{SELECT_TOKEN_KEYS}, split_part(token, ' ', 1) AS first_word,
    token[nullif(strpos(token, ' '), 0) + 1:] AS rest
FROM tokens WHERE token <> ''"""

COMPONENT_QUANTITY_SQL = (
    f"{SELECT_TOKEN_KEYS}, token, quantity FROM tokens WHERE token <> ''"
)

COMPONENT_SKUS_SQL = (
    f"{SELECT_TOKEN_KEYS}, token, product_sku FROM tokens WHERE token <> ''"
)

DROP_NULL_COMPONENTS_SQL = f"{SELECT_TOKEN_KEYS}, kit_sku, product_sku, quantity FROM tokens WHERE product_sku IS NOT NULL"

COUNT_NULL_COMPONENTS_SQL = f"""
{WITH_CATALOG} SELECT count(*) AS null_components FROM tokens WHERE regexp_full_match(token, '[0-9]+')"""

DISTINCT_COMPONENT_SKUS_SQL = (
    f"{WITH_CATALOG} SELECT sku FROM found_products WHERE NOT phantom"
)

REMOVE_SPACES_SQL = (
    f"{SELECT_TOKEN_KEYS}, replace(typed, ' ', '') AS compact FROM tokens"
)

DROP_SHORT_TOKENS_SQL = f"{REMOVE_SPACES_SQL} WHERE length(compact) > 2"

STRIP_LEADING_DIGIT_SQL = f"SELECT *, regexp_replace(compact, '^[0-9]', '') AS sku FROM ({DROP_SHORT_TOKENS_SQL})"

DISTINCT_CANDIDATE_SKUS_SQL = (
    f"{WITH_CATALOG} SELECT DISTINCT candidate_sku AS sku FROM tokens WHERE sku <> ''"
)

NAME_PRODUCTS_SQL = f"""
{WITH_CATALOG} SELECT DISTINCT candidate_sku AS sku, name
FROM tokens LEFT JOIN sheet_names n ON n.sku = candidate_sku WHERE candidate_sku <> ''"""
