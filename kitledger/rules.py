"""Validation rules for each warehouse table. Parquet has no constraints, so they are enforced at load time."""

from dataclasses import dataclass, replace

from pyspark.sql.types import DataType

from kitledger.schemas import BIGINT, INT, MONEY, TEXT, TIME


@dataclass(frozen=True)
class ColumnRule:
    """A column's data type and its optional not-null, maximum length and minimum value constraints."""

    column: str
    data_type: DataType = TEXT
    required: bool = False
    width: int | None = None
    minimum: int | None = None


CUSTOMER_RULES = (
    ColumnRule("name", required=True, width=100),
    ColumnRule("email", required=True, width=50),
    ColumnRule("cpf", required=True, width=14),
    ColumnRule("phone", width=20),
)

# Names are optional: a component that the product sheet does not list must still load.
PRODUCT_RULES = (
    ColumnRule("sku", required=True, width=100),
    ColumnRule("name", width=100),
)
KIT_NAME_MAX_LENGTH = 300
KIT_RULES = (
    ColumnRule("sku", required=True, width=100),
    ColumnRule("name", width=KIT_NAME_MAX_LENGTH),
)

KIT_CONTENT_RULES = (
    ColumnRule("kit_sku", required=True, width=100),
    ColumnRule("product_sku", required=True, width=100),
    ColumnRule("quantity", INT, required=True, minimum=1),
)

LINE_RULES = (
    ColumnRule("order_id", BIGINT),
    ColumnRule("order_date", TIME, required=True),
    ColumnRule("status", required=True, width=50),
    ColumnRule("payment_method", width=50),
    ColumnRule("kit_sku", width=100),
    ColumnRule("quantity", INT, required=True, minimum=1),
    ColumnRule("total_value", MONEY, required=True, minimum=0),
    ColumnRule("total_product", MONEY, required=True, minimum=0),
    ColumnRule("total_shipment", MONEY, required=True, minimum=0),
    ColumnRule("coupom_code", width=50),
    ColumnRule("coupom_value", MONEY),
    ColumnRule("delivery_state", width=50),
    ColumnRule("utm_source", width=300),
    ColumnRule("utm_medium", width=300),
    ColumnRule("utm_campaign", width=300),
    ColumnRule("transaction_installments", INT),
    ColumnRule("transaction_value", MONEY, required=True),
)

# Idempotent loads need `order_id` to identify lines that were already loaded.
KEYED_LINE_RULES = tuple(
    replace(rule, required=True) if rule.column == "order_id" else rule
    for rule in LINE_RULES
)

RESOLVED_LINE_RULES = (*LINE_RULES, ColumnRule("customer_id", BIGINT, required=True))
