"""DuckDB SQL equivalents of the individual staged load steps."""

from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    CLEANED_LINES_CTE,
    LINE_MAX_LENGTHS,
    PARSE_EXPRESSIONS,
    CLEANED_SHEETS_CTE,
    union_all,
    upsert,
)

UPSERT_CUSTOMERS_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE},
offers AS (SELECT *, batch_start AS win, row_id AS seq FROM customer_cells),
{upsert("merged", "offers", "wh_customers")}
SELECT cpf, m.id, m.name, m.email, m.phone,
    CASE WHEN s.id IS NULL THEN 'inserted'
        WHEN m.name = s.name AND m.email = s.email AND m.phone IS NOT DISTINCT FROM s.phone THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN wh_customers s USING (cpf)"""

RESOLVE_CUSTOMER_IDS_SQL = f"""
WITH {CLEANED_LINES_CTE}
SELECT row_id, batch_start, order_id, item_pos, order_date, status, payment_method, kit_sku, quantity,
    total_value, total_product, total_shipment, coupom_code, coupom_value, delivery_state, utm_source,
    utm_medium, utm_campaign, transaction_installments, transaction_value, id AS customer_id
FROM line_cells LEFT JOIN wh_customers USING (cpf)"""

INFER_MISSING_KITS_SQL = f"""
WITH {CLEANED_LINES_CTE}
SELECT kit_sku AS sku, '' AS name, count(*) AS lines, min(batch_start) AS first_batch
FROM line_cells WHERE length(kit_sku) <= 100 AND kit_sku NOT IN (SELECT sku FROM wh_kits) GROUP BY kit_sku"""

TOTAL_COLUMNS = ("total_value", "total_product", "total_shipment")
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "quantity",
    *TOTAL_COLUMNS,
    "transaction_value",
)
LINE_CHECKS = (
    *[(name, "not_null", f"{name} IS NULL") for name in REQUIRED_COLUMNS],
    *[
        (name, "unreadable", f"{name} IS NOT NULL AND ({expr}) IS NULL")
        for name, expr in PARSE_EXPRESSIONS.items()
    ],
    *[
        (name, "too_long", f"length({name}) > {max_length}")
        for name, max_length in LINE_MAX_LENGTHS.items()
    ],
    *[(name, "range", f"({PARSE_EXPRESSIONS[name]}) < 0") for name in TOTAL_COLUMNS],
    ("quantity", "range", f"({PARSE_EXPRESSIONS['quantity']}) <= 0"),
    (
        "cpf",
        "unknown_customer",
        "cpf IS NULL OR cpf NOT IN (SELECT cpf FROM wh_customers)",
    ),
)

LINE_REJECT_REPORT_SQL = f"WITH {CLEANED_LINES_CTE}\n" + union_all(
    f"""SELECT row_id, '{name}' AS column_name, '{rule}' AS rule, {name}::VARCHAR AS raw_value
    FROM line_cells WHERE {predicate}"""
    for name, rule, predicate in LINE_CHECKS
)

# (table, source CTE, column, required, max length)
DIMENSION_CHECKS = (
    ("staged_customers", "customer_cells", "name", True, 100),
    ("staged_customers", "customer_cells", "email", True, 50),
    ("staged_customers", "customer_cells", "cpf", True, 14),
    ("staged_customers", "customer_cells", "phone", False, 20),
    ("kit_sheet", "kit_cells", "sku", True, 100),
    ("kit_sheet", "kit_cells", "name", False, 300),
    ("product_sheet", "product_cells", "sku", True, 100),
    ("product_sheet", "product_cells", "name", False, 100),
)

DIMENSION_REJECT_REPORT_SQL = f"WITH {CLEANED_CUSTOMERS_CTE}, {CLEANED_SHEETS_CTE}\n" + union_all(
    f"""SELECT '{table}' AS table_name, row_id, '{name}' AS column_name,
        if({name} IS NULL, 'not_null', 'too_long') AS rule, length({name})::INTEGER AS text_length
    FROM {cte} WHERE ({required} AND {name} IS NULL) OR length({name}) > {max_length}"""
    for table, cte, name, required, max_length in DIMENSION_CHECKS
)
