"""Explicit schemas for the raw inputs and the warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DAY = DateType()
TIME = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def columns(first: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of `first` if given."""
    return StructType(
        [
            *(first or ()),
            *[StructField(name, data_type) for name, data_type in types.items()],
        ]
    )


# Headers of the three kinds of staging file, in file order.
CUSTOMER_FILE_COLUMNS = ("name", "phone", "email", "cpf")
ORDER_FILE_COLUMNS = (
    "cpf",
    "order_id",
    "order_date",
    "status",
    "payment_method",
    "total_value",
    "total_product",
    "total_shipment",
    "delivery_state",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "transaction_installments",
    "transaction_value",
    "coupom_code",
    "coupom_value",
    "kit_sku",
    "kit_name",
    "quantity",
)
RESOLVED_FILE_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "payment_method",
    "kit_sku",
    "quantity",
    "total_value",
    "total_product",
    "total_shipment",
    "coupom_code",
    "coupom_value",
    "delivery_state",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "transaction_installments",
    "transaction_value",
    "customer_id",
)

ORDER_PAGES = columns(
    page_id=BIGINT,
    fetch_id=BIGINT,
    batch_start=DAY,
    batch_end=DAY,
    page=INT,
    landed_at=TIME,
    body=TEXT,
)
STAGED_CUSTOMERS = columns(
    row_id=BIGINT,
    batch_start=DAY,
    batch_end=DAY,
    **dict.fromkeys(CUSTOMER_FILE_COLUMNS, TEXT),
)
STAGED_LINES = columns(
    row_id=BIGINT,
    batch_start=DAY,
    batch_end=DAY,
    item_pos=INT,
    **{name: BIGINT if name == "order_id" else TEXT for name in ORDER_FILE_COLUMNS},
)
KIT_SHEET = columns(
    row_id=BIGINT, store=TEXT, sku=TEXT, name=TEXT, kit_composition=TEXT
)
PRODUCT_SHEET = columns(row_id=BIGINT, store=TEXT, sku=TEXT, name=TEXT)
CSV_FILES = columns(file_id=BIGINT, kind=TEXT, file_name=TEXT, csv_text=TEXT)

CUSTOMERS = columns(id=BIGINT, name=TEXT, email=TEXT, cpf=TEXT, phone=TEXT)
PRODUCTS = columns(sku=TEXT, name=TEXT)
KITS = columns(sku=TEXT, name=TEXT)
KITS_CONTENT = columns(kit_sku=TEXT, product_sku=TEXT, quantity=INT)
ORDER_LINES = columns(
    id=BIGINT,
    order_id=BIGINT,
    item_pos=INT,
    order_date=TIME,
    customer_id=BIGINT,
    status=TEXT,
    payment_method=TEXT,
    kit_sku=TEXT,
    quantity=INT,
    total_value=MONEY,
    total_product=MONEY,
    total_shipment=MONEY,
    coupom_code=TEXT,
    coupom_value=MONEY,
    delivery_state=TEXT,
    utm_source=TEXT,
    utm_medium=TEXT,
    utm_campaign=TEXT,
    transaction_installments=INT,
    transaction_value=MONEY,
)

# These order-level amounts repeat on every line of an order, so summing them over lines overcounts.
ORDER_MONEY_COLUMNS = tuple(
    field.name for field in ORDER_LINES if field.dataType == MONEY
)
LINE_KEY = ("order_id", "item_pos")

REJECTS = columns(
    table_name=TEXT,
    row_key=TEXT,
    source_row=TEXT,
    column_name=TEXT,
    rule=TEXT,
    raw_value=TEXT,
)
QUARANTINED_PAGES = columns(ORDER_PAGES, reason=TEXT)
PAGE_INDEX = columns(page_id=BIGINT, landed_at=TIME, order_days=ArrayType(DAY))
INCOMPLETE_FETCHES = columns(
    fetch_id=BIGINT, total_pages=INT, missing_pages=INT, first_failed_page=BIGINT
)
