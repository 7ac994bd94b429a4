"""Parse landed pages of the order feed into orders and order lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day
from kitledger.functions.evaluation import with_pushdown_barrier
from kitledger.functions.readings import json_scalar_text, read_integer, parse_timestamp
from kitledger.schemas import QUARANTINED_PAGES

# Leaf fields are variants because the feed sends numbers both quoted and unquoted, and `[]` for a missing object.
PAGE_SCHEMA = """STRUCT<
    meta: STRUCT<pagination: STRUCT<total_pages: VARIANT>>,
    data: ARRAY<STRUCT<
        number: VARIANT,
        created_at: STRUCT<date: VARIANT>,
        status: STRUCT<data: STRUCT<alias: VARIANT, name: VARIANT>>,
        customer: STRUCT<data: STRUCT<
            generic_name: VARIANT, email: VARIANT, cpf: VARIANT, phone: STRUCT<full_number: VARIANT>>>,
        transactions: STRUCT<data: ARRAY<STRUCT<
            created_at: STRUCT<date: VARIANT>, installments: VARIANT, amount: VARIANT>>>,
        payments: ARRAY<STRUCT<name: VARIANT>>,
        value_total: VARIANT,
        value_products: VARIANT,
        shipment_cost: VARIANT,
        value_discount: VARIANT,
        shipping_address: STRUCT<data: STRUCT<state: VARIANT>>,
        utm_source: VARIANT,
        utm_medium: VARIANT,
        utm_campaign: VARIANT,
        promocode: STRUCT<data: STRUCT<code: VARIANT>>,
        spreadsheet: STRUCT<data: ARRAY<STRUCT<sku: VARIANT, product: VARIANT, quantity: VARIANT>>>
    >>
>"""

# Maps each output column to its path within an order. Only the first transaction and the first payment are used.
ORDER_PATHS = {
    "created_at": "created_at.date",
    "status_alias": "status.data.alias",
    "name": "customer.data.generic_name",
    "email": "customer.data.email",
    "phone": "customer.data.phone.full_number",
    "cpf": "customer.data.cpf",
    "order_id": "number",
    "order_date": "get(transactions.data, 0).created_at.date",
    "status": "status.data.name",
    "payment_method": "get(payments, 0).name",
    "total_value": "value_total",
    "total_product": "value_products",
    "total_shipment": "shipment_cost",
    "delivery_state": "shipping_address.data.state",
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign",
    "transaction_installments": "get(transactions.data, 0).installments",
    "transaction_value": "get(transactions.data, 0).amount",
    "coupom_code": "promocode.data.code",
    "coupom_value": "value_discount",
}
ITEM_PATHS = {"kit_sku": "sku", "kit_name": "product", "quantity": "quantity"}

# The order in which the feed delivered its lines. Determines which duplicate is kept and how ids are assigned.
FEED_ORDER = ("batch_start", "page_id", "order_pos", "item_pos")
PAGE_COLUMNS = ("page_id", "batch_start", "batch_end")
PAID = "paid"
PAGE_METADATA_COLUMN = "about_page"

# Spark limits variants to 128 MB, so above this size a parse failure does not necessarily mean invalid JSON.
LARGEST_JUDGED_BYTES = 64 << 20
JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def _parse_json(text: Column) -> Column:
    """Parse `text` as a variant, or return null. Falls back to a parser without string or number length limits."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    too_large_error = F.raise_error(
        F.format_string(
            "Page %s is too large to decode; ask for smaller pages.", "page_id"
        )
    )
    return F.coalesce(
        F.try_parse_json(text),
        F.from_json(wrapped, "value VARIANT", JSON_PARSER_OPTIONS)["value"],
        F.when(F.octet_length(text) > LARGEST_JUDGED_BYTES, too_large_error),
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `orders`, `order_count` and reported `total_pages`, or a `reason` if it is unreadable.

    A page is readable if its body is a single JSON object whose `data` is an array. Otherwise the reason is
    `empty`, `not_json` or `no_data`. A field with an unexpected type becomes null without affecting other fields.

    For duplicate JSON keys, the last value is kept. Spark only offers this as a session config, which is set here.
    A body that is too large to decode fails the job instead of being marked unreadable.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content. Append a sentinel that is only reached if the body is a single value.
    sentinel = F.xxhash64("body")
    wrapped = _parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    parsed = pages.withColumn("_sealed", with_pushdown_barrier(wrapped)).withColumn(
        "_page",
        with_pushdown_barrier(F.try_variant_get("_sealed", "$[0]", PAGE_SCHEMA)),
    )
    is_json = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    has_content = F.col("body").rlike(r"[^ \t\r\n]")
    reason = F.when(is_json, F.when(F.isnull("_page.data"), "no_data")).when(
        has_content, "not_json"
    )
    total_pages = read_integer(json_scalar_text("_page.meta.pagination.total_pages"))
    return parsed.withColumn("reason", reason.otherwise("empty")).select(
        *pages.columns,
        "reason",
        F.when(F.isnull("reason") & (total_pages >= 1), total_pages).alias(
            "total_pages"
        ),
        F.when(F.isnull("reason"), F.col("_page.data")).alias("orders"),
        F.when(F.isnull("reason"), F.size("_page.data")).alias("order_count"),
    )


def orders_of(
    decoded: DataFrame, keep: Sequence[str] = PAGE_COLUMNS, explode=F.posexplode
) -> DataFrame:
    """Explode pages into one row per order, with the page's `keep` columns, `order_pos`, raw fields and `items`."""
    orders = decoded.select(*keep, explode("orders").alias("order_pos", "order"))
    fields = [json_scalar_text(path).alias(name) for name, path in ORDER_PATHS.items()]
    return orders.select(*keep, "order_pos", "order.*").select(
        *keep, "order_pos", *fields, F.col("spreadsheet.data").alias("items")
    )


def explode_order_lines(orders: DataFrame, explode=F.posexplode) -> DataFrame:
    """Return one row per purchased kit, repeating the order's fields. By default, orders without items are dropped."""
    items = orders.select("*", explode("items").alias("item_pos", "item"))
    fields = {
        name: json_scalar_text(f"item.{path}") for name, path in ITEM_PATHS.items()
    }
    return items.withColumns(fields).drop("items", "item")


def item_count() -> Column:
    return F.zeroifnull(F.array_size("items"))


def creation_day() -> Column:
    """Return the order's creation date in the feed's local time, or null if it cannot be parsed."""
    return utc_day(parse_timestamp(F.col("created_at")))


def is_paid() -> Column:
    return F.col("status_alias") == PAID


def created_between(first_day: date, last_day: date) -> Column:
    """Return whether an order was created between `first_day` and `last_day`, inclusive."""
    return creation_day().between(F.lit(first_day), F.lit(last_day))


def created_in_window() -> Column:
    """Return whether an order was created within the batch window its page was requested for."""
    return creation_day().between(F.col("batch_start"), F.col("batch_end"))


def paid_lines(pages: DataFrame) -> DataFrame:
    """Return the raw lines of paid orders created within their page's batch window."""
    return explode_order_lines(
        orders_of(decode_pages(pages)).filter(is_paid() & created_in_window())
    )


def extract_lines_and_pages(pages: DataFrame, order_filter: Column) -> DataFrame:
    """Extract the raw lines of orders matching `order_filter`, together with page metadata.

    Each page's first row holds the metadata in `about_page` and may be a placeholder rather than an order line.
    Both are extracted in one pass because parsing is the most expensive step of a load. Materialize the result,
    then split it with `select_extracted_lines`, `select_extracted_pages` and `select_unreadable_pages`.
    """
    order_days = F.transform(
        "orders",
        lambda order: utc_day(
            parse_timestamp(order["created_at"]["date"].try_cast("string"))
        ),
    )
    page_metadata = F.struct(
        *[name for name in QUARANTINED_PAGES.names if name != "body"],
        F.when(F.isnotnull("reason"), F.col("body")).alias("body"),
        "total_pages",
        "order_count",
        F.array_distinct(order_days).alias("order_days"),
    )
    decoded = decode_pages(pages).withColumn(PAGE_METADATA_COLUMN, page_metadata)
    orders = orders_of(
        decoded, (*PAGE_COLUMNS, "fetch_id", PAGE_METADATA_COLUMN), F.posexplode_outer
    )
    is_first_order = F.zeroifnull("order_pos") == 0
    filtered = orders.filter(is_first_order | order_filter).withColumn(
        "items", F.when(~is_first_order | order_filter, F.col("items"))
    )
    lines = explode_order_lines(filtered, F.posexplode_outer).filter(
        is_first_order | F.isnotnull("item_pos")
    )
    return lines.withColumn(
        PAGE_METADATA_COLUMN,
        F.when(
            is_first_order & (F.zeroifnull("item_pos") == 0),
            F.col(PAGE_METADATA_COLUMN),
        ),
    )


def select_extracted_lines(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.isnotnull("item_pos")).drop(PAGE_METADATA_COLUMN)


def select_extracted_pages(extracted: DataFrame) -> DataFrame:
    """Return each page's metadata and order creation dates (`order_days`). Only unreadable pages retain `body`."""
    return extracted.filter(F.isnotnull(f"{PAGE_METADATA_COLUMN}.page_id")).select(
        f"{PAGE_METADATA_COLUMN}.*"
    )


def select_unreadable_pages(extracted: DataFrame) -> DataFrame:
    return (
        select_extracted_pages(extracted)
        .filter(F.isnotnull("reason"))
        .select(*QUARANTINED_PAGES.names)
    )
