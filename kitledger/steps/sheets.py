"""Individual steps for parsing the catalog sheets into tokens, SKUs and quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import MAIN_STORE
from kitledger.functions.compositions import (
    has_min_candidate_length,
    split_at_first_space,
    without_leading_digit,
)
from kitledger.functions.text import without_spaces
from kitledger.operators import catalog
from kitledger.operators.catalog import EDGE_KEY, SHEET_ORDER, TOKEN_ORDER
from kitledger.sources.datasets import read_cleaned_table, read_sheets


def _read_composition_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.tokenize_compositions(
        catalog.build_sellables(*read_sheets(spark, data_dir))
    )


def select_store_catalog(
    spark: SparkSession, data_dir: str, store: str = MAIN_STORE
) -> DataFrame:
    """Return the sellable items for the given store."""
    return catalog.filter_by_store(
        catalog.build_sellables(*read_sheets(spark, data_dir)), store
    )


def drop_incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the product rows that have both a SKU and a name."""
    return catalog.filter_complete_products(
        read_cleaned_table(spark, data_dir, "product_sheet")
    )


def self_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Represent each complete product as a kit containing one unit of itself."""
    kits_df = catalog.products_as_kits(
        read_cleaned_table(spark, data_dir, "product_sheet")
    )
    return kits_df.select("row_id", "sku", "kit_composition")


def union_kits_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the kit table's candidate rows from both sheets, keeping duplicates."""
    return catalog.build_sellables(*read_sheets(spark, data_dir)).select(
        *SHEET_ORDER, "sku", "name"
    )


def explode_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each composition into its raw comma-separated tokens, including empty ones."""
    return _read_composition_tokens(spark, data_dir).select(
        *TOKEN_ORDER, "kit_sku", "typed"
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from each token."""
    return _read_composition_tokens(spark, data_dir).select(
        *TOKEN_ORDER, "typed", "token"
    )


def reject_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the empty tokens left by stray commas, which parsing skips."""
    return (
        _read_composition_tokens(spark, data_dir)
        .filter(F.col("rule") == "empty_token")
        .select(*TOKEN_ORDER, "kit_sku")
    )


def split_quantity_and_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-empty token at its first space."""
    parts = split_at_first_space("token")
    tokens_df = catalog.filter_non_empty_tokens(
        _read_composition_tokens(spark, data_dir)
    )
    return tokens_df.select(
        *TOKEN_ORDER, F.get(parts, 0).alias("first_word"), F.get(parts, 1).alias("rest")
    )


def component_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity parsed from each non-empty token, or null if it has no valid quantity."""
    return catalog.filter_non_empty_tokens(
        _read_composition_tokens(spark, data_dir)
    ).select(*TOKEN_ORDER, "token", "quantity")


def component_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU parsed from each non-empty token, whether or not its first word is numeric."""
    return catalog.filter_non_empty_tokens(
        _read_composition_tokens(spark, data_dir)
    ).select(*TOKEN_ORDER, "token", "product_sku")


def drop_null_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens without a SKU and return the remaining kit-to-product edges."""
    return catalog.filter_component_tokens(
        _read_composition_tokens(spark, data_dir)
    ).select(*TOKEN_ORDER, *EDGE_KEY, "quantity")


def count_null_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty tokens that are dropped because they have no SKU."""
    return catalog.null_components(_read_composition_tokens(spark, data_dir)).agg(
        F.count("*").alias("null_components")
    )


def distinct_component_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct SKUs used as a component of any kit."""
    return catalog.get_component_skus(_read_composition_tokens(spark, data_dir))


def remove_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all spaces from each token. This is the first step of candidate SKU parsing."""
    return _read_composition_tokens(spark, data_dir).select(
        *TOKEN_ORDER, without_spaces("typed").alias("compact")
    )


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the space-stripped tokens that meet the minimum length for a candidate SKU."""
    return remove_spaces(spark, data_dir).filter(
        has_min_candidate_length(F.col("compact"))
    )


def strip_leading_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip one leading digit, assumed to be the quantity, from each candidate token."""
    return drop_short_tokens(spark, data_dir).withColumn(
        "sku", without_leading_digit("compact")
    )


def distinct_candidate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidate SKUs parsed from the space-stripped tokens."""
    return catalog.get_candidate_skus(_read_composition_tokens(spark, data_dir))


def name_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each candidate SKU's name in the product sheet. Unmatched SKUs get a null name."""
    product_sheet_df = read_cleaned_table(spark, data_dir, "product_sheet")
    return catalog.with_sheet_names(
        distinct_candidate_skus(spark, data_dir), product_sheet_df
    )
