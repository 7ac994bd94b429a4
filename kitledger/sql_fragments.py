"""Shared DuckDB SQL fragments for the `*_sql` modules.

Those modules are reference implementations of each job, written for clarity rather than scale, over views
named after the tables. The tests compare the Spark jobs' output against them.
"""

from collections.abc import Iterable

from kitledger.functions.text import MISSING_MARKERS

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
MISSING_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

MONEY_COLUMNS = (
    "total_value",
    "total_product",
    "total_shipment",
    "coupom_value",
    "transaction_value",
)
LINE_MAX_LENGTHS = {
    "status": 50,
    "payment_method": 50,
    "kit_sku": 100,
    "coupom_code": 50,
    "delivery_state": 50,
    "utm_source": 300,
    "utm_medium": 300,
    "utm_campaign": 300,
}
LINE_VALUE_SELECT_LIST = """order_date, customer_id, status, payment_method, kit_sku, quantity, total_value,
    total_product, total_shipment, coupom_code, coupom_value, delivery_state, utm_source, utm_medium,
    utm_campaign, transaction_installments, transaction_value"""
ORDER_FILE_SELECT_LIST = """cpf, order_id, order_date, status, payment_method, total_value, total_product, total_shipment,
    delivery_state, utm_source, utm_medium, utm_campaign, transaction_installments, transaction_value,
    coupom_code, coupom_value, kit_sku, kit_name, quantity"""


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def upper(expr: str) -> str:
    return f"translate({strip(expr)}, '{LETTERS}', '{LETTERS.upper()}')"


def code(expr: str) -> str:
    return f"nullif({upper(expr)}, '')"


def tag(expr: str) -> str:
    return f"nullif(translate({strip(expr)}, '{LETTERS.upper()}', '{LETTERS}'), '')"


def extract_digits(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


def cell(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({MISSING_MARKER_LITERALS}) THEN {expr} END"


def integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def money(expr: str) -> str:
    is_decimal = f"regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?')"
    amount = f"TRY_CAST(regexp_extract({expr}, '^[^.]*([.][0-9]{{1,3}})?') AS DECIMAL(38, 3))"
    return f"CASE WHEN {is_decimal} AND abs({amount}) < 99999999.995 THEN round({amount}, 2)::DECIMAL(10, 2) END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def json_scalar(document: str, path: str) -> str:
    is_scalar = f"json_type({document}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN json_extract_string({document}, '$.{path}') END"


def cells(table: str, *column_names: str) -> str:
    """Build a query over `table` that replaces missing-value markers in the given columns with null."""
    return f"SELECT * REPLACE ({', '.join(f'{cell(name)} AS {name}' for name in column_names)}) FROM {table}"


PARSE_EXPRESSIONS = {
    "order_id": integer("order_id::VARCHAR", "BIGINT"),
    "order_date": parse_timestamp("order_date"),
    "quantity": integer("quantity"),
    "transaction_installments": integer("transaction_installments"),
    **{name: money(name) for name in MONEY_COLUMNS},
}


def typed(raw_lines: str) -> str:
    """Build a query that parses numbers and timestamps. `unreadable` lists the columns that failed, sorted by name."""
    parsed_columns = ", ".join(
        f"{expr} AS {name}" for name, expr in PARSE_EXPRESSIONS.items()
    )
    parse_failures = ", ".join(
        f"CASE WHEN {name} IS NOT NULL AND ({PARSE_EXPRESSIONS[name]}) IS NULL THEN '{name}' END"
        for name in sorted(PARSE_EXPRESSIONS)
    )
    return f"SELECT * REPLACE ({parsed_columns}), concat_ws(',', {parse_failures}) AS unreadable FROM {raw_lines}"


VALID_CUSTOMER_PREDICATE = """length(name) <= 100 AND length(email) <= 50 AND length(cpf) <= 14
    AND coalesce(length(phone), 0) <= 20"""
VALID_LINE_PREDICATE = f"""unreadable = '' AND order_date IS NOT NULL AND status IS NOT NULL AND quantity > 0
    AND total_value >= 0 AND total_product >= 0 AND total_shipment >= 0 AND transaction_value IS NOT NULL
    AND {" AND ".join(f"coalesce(length({name}), 0) <= {max_len}" for name, max_len in LINE_MAX_LENGTHS.items())}"""

LINE_TEXT_COLUMNS = (
    "cpf",
    "kit_name",
    *LINE_MAX_LENGTHS,
    *[name for name in PARSE_EXPRESSIONS if name != "order_id"],
)
CLEANED_CUSTOMERS_CTE = (
    f"customer_cells AS ({cells('staged_customers', 'name', 'phone', 'email', 'cpf')})"
)
CLEANED_LINES_CTE = f"line_cells AS ({cells('staged_lines', *LINE_TEXT_COLUMNS)})"
CLEANED_SHEETS_CTE = f"""
kit_cells AS ({cells("kit_sheet", "sku", "name", "kit_composition")}),
product_cells AS ({cells("product_sheet", "sku", "name")})"""

WINDOW_LABEL_EXPR = "batch_start || '_to_' || batch_end"

STORED_LINES_CTE = """
stored_lines AS (SELECT * REPLACE (make_timestamp(epoch_us(order_date)) AS order_date) FROM wh_order_lines),
stored_orders AS (
    SELECT * FROM stored_lines WHERE order_id IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY order_id)),
distinct_lines AS (
    SELECT * FROM stored_lines WHERE order_id IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY order_id, item_pos))"""

FEED_CTE = f"""
landings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
        CASE WHEN json_valid(body) THEN body END AS document,
        coalesce(json_type(document, '$.data') = 'ARRAY', false) AS readable
    FROM order_pages),
order_documents AS (
    SELECT page_id, fetch_id, page, batch_start, batch_end, landed_at,
        unnest(json_extract(document, '$.data[*]')) AS o,
        (generate_subscripts(json_extract(document, '$.data[*]'), 1) - 1)::INTEGER AS order_pos
    FROM landings WHERE readable),
feed_orders AS (
    SELECT * EXCLUDE (o),
        {parse_timestamp(json_scalar("o", "created_at.date"))} AS created_at,
        {json_scalar("o", "status.data.alias")} AS status_alias,
        {json_scalar("o", "customer.data.generic_name")} AS name,
        {json_scalar("o", "customer.data.email")} AS email,
        {json_scalar("o", "customer.data.phone.full_number")} AS phone,
        {json_scalar("o", "customer.data.cpf")} AS cpf,
        {json_scalar("o", "number")} AS order_id,
        {json_scalar("o", "transactions.data[0].created_at.date")} AS order_date,
        {json_scalar("o", "status.data.name")} AS status,
        {json_scalar("o", "payments[0].name")} AS payment_method,
        {json_scalar("o", "value_total")} AS total_value,
        {json_scalar("o", "value_products")} AS total_product,
        {json_scalar("o", "shipment_cost")} AS total_shipment,
        {json_scalar("o", "shipping_address.data.state")} AS delivery_state,
        {json_scalar("o", "utm_source")} AS utm_source,
        {json_scalar("o", "utm_medium")} AS utm_medium,
        {json_scalar("o", "utm_campaign")} AS utm_campaign,
        {json_scalar("o", "transactions.data[0].installments")} AS transaction_installments,
        {json_scalar("o", "transactions.data[0].amount")} AS transaction_value,
        {json_scalar("o", "promocode.data.code")} AS coupom_code,
        {json_scalar("o", "value_discount")} AS coupom_value,
        coalesce(json_extract(o, '$.spreadsheet.data[*]'), []) AS items
    FROM order_documents),
feed_lines AS (
    SELECT * EXCLUDE (item), {json_scalar("item", "sku")} AS kit_sku, {json_scalar("item", "product")} AS kit_name,
        {json_scalar("item", "quantity")} AS quantity,
        row_number() OVER (ORDER BY batch_start, page_id, order_pos, item_pos) AS seq
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
            (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos FROM feed_orders)),
paid_lines AS (
    SELECT * FROM feed_lines WHERE status_alias = 'paid' AND created_at::DATE BETWEEN batch_start AND batch_end),
answers AS (
    SELECT * FROM landings WHERE readable QUALIFY page_id = min(page_id) OVER (PARTITION BY fetch_id, page)),
announcements AS (
    SELECT fetch_id, {integer(json_scalar("document", "meta.pagination.total_pages"))} AS total_pages
    FROM answers WHERE page = 1 AND total_pages >= 1)"""


def catalog(condition: str = "true") -> str:
    """Build the CTEs for the sellables, tokens, edges and products of the sheet rows that satisfy `condition`."""
    after_first_space = "regexp_replace(token, '^[^ ]* ', '')"
    without_leading_digit = "regexp_replace(replace(typed, ' ', ''), '^[0-9]', '')"
    return f"""{CLEANED_SHEETS_CTE},
listed_products AS (SELECT * FROM product_cells WHERE {condition} AND sku IS NOT NULL AND name IS NOT NULL),
sellables AS (
    SELECT 'kit' AS source, row_id, store, sku, name, {strip("kit_composition")} AS kit_composition
    FROM kit_cells WHERE {condition}
    UNION ALL SELECT 'product', row_id, store, sku, name, {strip("'1 ' || sku")} FROM listed_products),
pieces AS (
    SELECT source, row_id, store, sku AS kit_sku, unnest(parts) AS typed,
        (generate_subscripts(parts, 1) - 1)::INTEGER AS token_pos
    FROM (SELECT *, coalesce(string_split(kit_composition, ','), [NULL]) AS parts FROM sellables)),
tokens AS (
    SELECT *, {strip("typed")} AS token,
        CASE WHEN NOT regexp_full_match(token, '[0-9]*')
            THEN replace({strip(after_first_space)}, ' ', '') END AS product_sku,
        CASE WHEN contains(token, ' ') THEN {integer("split_part(token, ' ', 1)")}
            WHEN product_sku IS NOT NULL THEN 1 END AS quantity,
        CASE WHEN length(replace(typed, ' ', '')) > 2 THEN {strip(without_leading_digit)} END AS candidate_sku
    FROM pieces),
edges AS (
    SELECT source, row_id, token_pos, kit_sku, product_sku, quantity FROM tokens WHERE quantity IS NOT NULL),
sheet_names AS (SELECT sku, arg_min(name, row_id) AS name FROM listed_products GROUP BY sku),
found_products AS (
    SELECT sku, CASE WHEN bool_or(is_candidate) THEN any_value(name) END AS name,
        bool_and(is_candidate) AS phantom
    FROM (SELECT candidate_sku AS sku, true AS is_candidate FROM tokens
        UNION SELECT product_sku, false FROM tokens) LEFT JOIN sheet_names USING (sku)
    WHERE sku <> '' GROUP BY sku)"""


def upsert(name: str, candidates: str, existing: str) -> str:
    """Build CTE `name`: the `existing` customers after upserting `candidates`, which need `win` and `seq` columns."""
    return f"""
{name}_winners AS (
    SELECT cpf, name, email, phone, min(win) OVER same AS first_win, min((win, seq)) OVER same AS first_seen
    FROM {candidates} WHERE {VALID_CUSTOMER_PREDICATE} WINDOW same AS (PARTITION BY cpf)
    QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY win DESC, seq) = 1),
{name} AS (
    SELECT id, cpf, name, email, phone, NULL::DATE AS first_win
    FROM {existing} ANTI JOIN {name}_winners USING (cpf)
    UNION ALL SELECT s.id, cpf, w.name, w.email, w.phone, NULL FROM {existing} s JOIN {name}_winners w USING (cpf)
    UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM {existing}) + row_number() OVER (ORDER BY first_seen),
        cpf, name, email, phone, first_win
    FROM {name}_winners ANTI JOIN {existing} USING (cpf))"""


def append(
    name: str, raw_lines: str, customers: str, existing: str, condition: str = "true"
) -> str:
    """Build CTE `name`: the valid, deduplicated `raw_lines` not yet in `existing`, joined with customer details."""
    return f"""
{name}_firsts AS (
    SELECT l.*, c.id AS customer_id, c.name AS final_name, c.email AS final_email, c.phone AS final_phone
    FROM ({typed(raw_lines)}) l JOIN {customers} c USING (cpf)
    WHERE order_id IS NOT NULL AND {VALID_LINE_PREDICATE} AND ({condition})
    QUALIFY row_number() OVER (PARTITION BY order_id, item_pos ORDER BY win, seq) = 1),
{name} AS (
    SELECT (SELECT coalesce(max(id), 0) FROM {existing}) + row_number() OVER (ORDER BY win, seq) AS id, *
    FROM {name}_firsts ANTI JOIN {existing} USING (order_id, item_pos))"""


def build_page_load_ctes(
    name: str,
    date_range: str,
    window_expr: str,
    customers: str = "wh_customers",
    lines: str = "wh_order_lines",
    condition: str = "true",
) -> str:
    """Build CTEs `<name>_customers` and `<name>_lines` for a load of the paid orders created in `date_range`."""
    return f"""
{name}_raw AS (
    SELECT *, {window_expr} AS win FROM feed_lines WHERE status_alias = 'paid' AND created_at::DATE BETWEEN {date_range}),
{name}_offers AS (SELECT * FROM {name}_raw QUALIFY seq = min(seq) OVER (PARTITION BY win, cpf)),
{upsert(f"{name}_customers", f"{name}_offers", customers)},
{append(f"{name}_lines", f"{name}_raw", f"{name}_customers", lines, condition)}"""
