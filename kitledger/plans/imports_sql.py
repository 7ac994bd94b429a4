"""DuckDB SQL for the output of the delivered CSV file imports."""

from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.sql_fragments import (
    LINE_VALUE_SELECT_LIST,
    ORDER_FILE_SELECT_LIST,
    VALID_LINE_PREDICATE,
    cell,
    integer,
    typed,
)

RECORDS_CTE = r"""
record_texts AS (
    SELECT file_id, kind, file_name, unnest(texts) AS text,
        (generate_subscripts(texts, 1) - 2)::INTEGER AS record_pos
    FROM (SELECT *, regexp_extract_all(ltrim(csv_text, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
        FROM csv_files)),
split_records AS (
    SELECT *, [CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(',' || text, ',(("[^"]*"|[^",])*)', 1)] AS cells
    FROM record_texts),
records AS (
    SELECT r.*, h.cells AS header FROM split_records r JOIN split_records h USING (file_id)
    WHERE h.record_pos = -1 AND r.record_pos >= 0 AND len(r.cells) <= len(h.cells))"""


def _select_by_header(kind: str, **headers: str) -> str:
    """Build a query for records of one kind, taking each column from the leftmost header matching its LIKE pattern."""
    positions = {
        name: f"list_position([h LIKE '{pattern}' FOR h IN header], true)"
        for name, pattern in headers.items()
    }
    select_list = ", ".join(
        f"{cell(f'cells[{position}]')} AS {name}"
        for name, position in positions.items()
    )
    has_all_headers = " AND ".join(f"{position} > 0" for position in positions.values())
    return f"SELECT file_id, record_pos, kind, file_name, {select_list} FROM records WHERE kind = '{kind}' AND {has_all_headers}"


def select_by_name(kind: str, column_names: tuple[str, ...]) -> str:
    return _select_by_header(kind, **{name: name for name in column_names})


def select_with_window(kind: str, column_names: tuple[str, ...]) -> str:
    pattern = rf"^{kind}_(\d{{4}}-\d\d-\d\d)_to_(\d{{4}}-\d\d-\d\d)[.]csv$"
    return f"""
    SELECT *, TRY_CAST(regexp_extract(file_name, '{pattern}', 1) AS DATE) AS first_day,
        TRY_CAST(regexp_extract(file_name, '{pattern}', 2) AS DATE) AS last_day,
        if(last_day IS NULL, NULL, first_day) AS batch_start, if(first_day IS NULL, NULL, last_day) AS batch_end
    FROM ({select_by_name(kind, column_names)})"""


KIT_TABS_QUERY = _select_by_header(
    "kit_tab", sku="SKU", name="%Descrição", kit_composition="SKU dos Componentes"
)
PRODUCT_TABS_QUERY = _select_by_header("product_tab", sku="SKU", name="%Descrição")
RESOLVED_RECORDS_QUERY = f"""
    SELECT * REPLACE ({integer("customer_id", "BIGINT")} AS customer_id)
    FROM ({typed(f"({select_by_name('resolved', RESOLVED_FILE_COLUMNS)})")})"""

IMPORT_CUSTOMER_FILES_SQL = f"""
WITH {RECORDS_CTE} SELECT file_id, record_pos, batch_start, batch_end, name, phone, email, cpf
FROM ({select_with_window("customers", CUSTOMER_FILE_COLUMNS)})"""

IMPORT_ORDER_FILES_SQL = f"""
WITH {RECORDS_CTE}, raw_lines AS ({select_by_name("orders", ORDER_FILE_COLUMNS)})
SELECT file_id, record_pos, {ORDER_FILE_SELECT_LIST}, unreadable FROM ({typed("raw_lines")})"""

IMPORT_CATALOG_TABS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, record_pos, kind, regexp_extract_all(file_name, '^[^_]*_(.*)[.]csv$', 1)[1] AS store,
    sku, name, kit_composition
FROM ({KIT_TABS_QUERY} UNION ALL BY NAME {PRODUCT_TABS_QUERY})"""

APPEND_RESOLVED_FILES_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, record_pos,
    (SELECT coalesce(max(id), 0) FROM wh_order_lines) + row_number() OVER (ORDER BY file_id, record_pos) AS id,
    order_id, item_pos, {LINE_VALUE_SELECT_LIST}, kit_sku IS NOT NULL AND kit_sku NOT IN (SELECT sku FROM wh_kits) AS new_kit
FROM (
    SELECT *, if(order_id IS NULL, 0, row_number() OVER same_order - 1)::INTEGER AS item_pos
    FROM ({RESOLVED_RECORDS_QUERY}) WINDOW same_order AS (PARTITION BY file_id, order_id ORDER BY record_pos))
WHERE {VALID_LINE_PREDICATE} AND customer_id IN (SELECT id FROM wh_customers)"""
