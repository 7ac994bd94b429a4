"""Derive kits, unit products and kit contents from a store's kit and product sheets.

Missing cells in the input sheets must already be normalized to null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.defaults import STORES
from kitledger.functions.compositions import (
    candidate_sku,
    parse_component_sku,
    single_unit_composition,
    token_rejection_reason,
    parse_token_quantity,
)
from kitledger.functions.text import strip
from kitledger.operators.keys import first_per_key

# Sort kit rows before product rows ('kit' sorts first), then by position within the sheet.
SHEET_ORDER = ("source", "row_id")
TOKEN_ORDER = (*SHEET_ORDER, "token_pos")
EDGE_KEY = ("kit_sku", "product_sku")


def validate_store(store: str, stores: Sequence[str] = STORES) -> None:
    """Raise `ValueError` for an unknown store, so that a typo does not silently produce an empty load."""
    if store not in stores:
        raise ValueError(f"Unknown store {store!r}; choose from {', '.join(stores)}.")


def filter_by_store(
    sheet: DataFrame, store: str, stores: Sequence[str] = STORES
) -> DataFrame:
    validate_store(store, stores)
    return sheet.filter(F.col("store") == store)


def filter_complete_products(product_sheet: DataFrame) -> DataFrame:
    """Return the product rows that have both a SKU and a name."""
    return product_sheet.dropna(subset=["sku", "name"])


def select_listed_kits(kit_sheet: DataFrame) -> DataFrame:
    return kit_sheet.select(
        F.lit("kit").alias("source"),
        "row_id",
        "store",
        "sku",
        "name",
        "kit_composition",
    )


def products_as_kits(product_sheet: DataFrame) -> DataFrame:
    composition = single_unit_composition("sku").alias("kit_composition")
    return filter_complete_products(product_sheet).select(
        F.lit("product").alias("source"), "row_id", "store", "sku", "name", composition
    )


def build_sellables(kit_sheet: DataFrame, product_sheet: DataFrame) -> DataFrame:
    """Return everything that can be ordered: all kit rows, plus each complete product as a single-unit kit."""
    sellables = select_listed_kits(kit_sheet).unionByName(
        products_as_kits(product_sheet)
    )
    return sellables.withColumn("kit_composition", strip("kit_composition"))


def tokenize_compositions(kits: DataFrame) -> DataFrame:
    """Return one row per comma-separated token, with raw text `typed`, stripped text `token` and its parsed fields.

    Empty tokens are kept, and a kit without a composition yields one null token, so that both can be reported.
    """
    raw_tokens = F.posexplode_outer(F.split("kit_composition", ",")).alias(
        "token_pos", "typed"
    )
    token = F.col("token")
    return (
        kits.select(*SHEET_ORDER, "store", F.col("sku").alias("kit_sku"), raw_tokens)
        .withColumns({"token_pos": F.zeroifnull("token_pos"), "token": strip("typed")})
        .withColumns(
            {
                "product_sku": parse_component_sku(token),
                "quantity": parse_token_quantity(token),
                "candidate_sku": candidate_sku(F.col("typed")),
            }
        )
        .withColumn("rule", token_rejection_reason(token, F.col("quantity")))
    )


def filter_non_empty_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.filter(F.col("token") != "")


def null_components(tokens: DataFrame) -> DataFrame:
    """Return non-empty tokens that have no product SKU, such as a bare number."""
    return filter_non_empty_tokens(tokens).filter(F.isnull("product_sku"))


def filter_component_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.filter(F.isnotnull("product_sku"))


def build_kit_edges(tokens: DataFrame) -> DataFrame:
    """Return one kit-to-product edge per token with a SKU and an integer quantity, keeping duplicates and zeros."""
    return (
        filter_component_tokens(tokens)
        .filter(F.isnotnull("quantity"))
        .select(*TOKEN_ORDER, *EDGE_KEY, "quantity")
    )


def _distinct_skus(tokens: DataFrame, sku_col: str) -> DataFrame:
    return (
        tokens.select(F.col(sku_col).alias("sku")).filter(F.col("sku") != "").distinct()
    )


def get_candidate_skus(tokens: DataFrame) -> DataFrame:
    return _distinct_skus(tokens, "candidate_sku")


def get_component_skus(tokens: DataFrame) -> DataFrame:
    return _distinct_skus(tokens, "product_sku")


def with_sheet_names(skus: DataFrame, product_sheet: DataFrame) -> DataFrame:
    """Add the name from each SKU's first complete row in the product sheet, or null if there is none."""
    names = first_per_key(
        filter_complete_products(product_sheet).select("sku", "name", "row_id"),
        ["sku"],
        ["row_id"],
    )
    return skus.join(names.drop("row_id"), "sku", "left")


def derive_products(tokens: DataFrame, product_sheet: DataFrame) -> DataFrame:
    """Return every SKU parsed as either a candidate or a component. Only candidates are given a name.

    `phantom` flags a candidate that is never parsed as a component: `12 ABC` also yields the candidate `2ABC`.
    """
    parsed_skus = tokens.selectExpr(
        "stack(2, candidate_sku, true, product_sku, false) AS (sku, is_candidate)"
    )
    by_sku = parsed_skus.filter(F.col("sku") != "").groupBy("sku")
    products = by_sku.agg(
        F.bool_or("is_candidate").alias("is_candidate"),
        F.bool_and("is_candidate").alias("phantom"),
    )
    name = F.when(F.col("is_candidate"), F.col("name"))
    return with_sheet_names(products, product_sheet).select(
        "sku", name.alias("name"), "phantom"
    )
