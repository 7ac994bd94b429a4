"""Load a store's catalog sheets. Loads are insert-only: existing products, kits and contents are never updated."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import MAIN_STORE, STORES
from kitledger.operators import catalog
from kitledger.operators.catalog import EDGE_KEY, SHEET_ORDER, TOKEN_ORDER
from kitledger.operators.constraints import (
    VIOLATIONS,
    rejects,
    validate_rows,
    filter_valid_rows,
    violation_struct,
    with_violation,
)
from kitledger.operators.keys import first_per_key
from kitledger.operators.skew import salted_join
from kitledger.plans.imports import read_sheets_from_tabs
from kitledger.plans.loading import fail_on_rejects
from kitledger.rules import KIT_CONTENT_RULES, KIT_RULES, PRODUCT_RULES
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_sheets
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_catalog(
    warehouse: Warehouse,
    kit_sheet: DataFrame,
    product_sheet: DataFrame,
    store: str,
    *,
    stores: Sequence[str] = STORES,
    drop_phantoms: bool = False,
    strict: bool = False,
) -> int:
    """Insert one store's new products, kits and kit contents; return the number of edges with a null component.

    The first valid row per key in sheet order is inserted, so a duplicate component keeps its first quantity.
    Invalid rows and tokens go to the rejects table or, with `strict`, fail the load before any write.
    """
    product_sheet = catalog.filter_by_store(product_sheet, store, stores)
    sellables = catalog.build_sellables(
        catalog.filter_by_store(kit_sheet, store, stores), product_sheet
    )
    tokens = checkpoint(catalog.tokenize_compositions(sellables))

    kits = validate_rows(sellables.select(*SHEET_ORDER, "sku", "name"), KIT_RULES)
    candidates = catalog.derive_products(tokens, product_sheet)
    products = checkpoint(
        validate_rows(
            candidates.filter(~F.col("phantom")) if drop_phantoms else candidates,
            PRODUCT_RULES,
        )
    )
    edges = validate_rows(catalog.build_kit_edges(tokens), KIT_CONTENT_RULES)
    edges = _validate_foreign_key(edges, "kit_sku", warehouse.kits, kits)
    edges = _validate_foreign_key(edges, "product_sku", warehouse.products, products)
    edges = checkpoint(edges)

    incomplete_tokens = tokens.filter(F.isnull("product_sku") | F.isnull("quantity"))
    invalid_tokens = incomplete_tokens.withColumn(
        VIOLATIONS, F.array(violation_struct("token", F.col("rule")))
    )
    rejected = (
        rejects(kits, "kits", ["sku"], F.struct(*SHEET_ORDER))
        .union(
            rejects(
                products, "products", ["sku"], F.struct(F.lit(store).alias("store"))
            )
        )
        .union(rejects(edges, "kits_content", EDGE_KEY, F.struct(*TOKEN_ORDER)))
        .union(
            rejects(invalid_tokens, "kits_content", EDGE_KEY, F.struct(*TOKEN_ORDER))
        )
    )
    if strict:
        fail_on_rejects(rejected)

    warehouse.products.insert_absent(filter_valid_rows(products))
    warehouse.kits.insert_absent(
        first_per_key(filter_valid_rows(kits), ["sku"], SHEET_ORDER)
    )
    warehouse.kits_content.insert_absent(
        first_per_key(filter_valid_rows(edges), EDGE_KEY, TOKEN_ORDER)
    )
    warehouse.rejects.insert_absent(rejected)

    null_component_count = catalog.null_components(tokens).count()
    log.info(
        "Catalog of %s loaded; %d edges dropped for a null component",
        store,
        null_component_count,
    )
    return null_component_count


def _validate_foreign_key(
    edges: DataFrame, column: str, parent_table: Table, incoming_parents: DataFrame
) -> DataFrame:
    """Flag edges whose `column` references a SKU in neither the parent table nor its valid incoming rows."""
    skus = (
        parent_table.read()
        .select("sku")
        .union(filter_valid_rows(incoming_parents).select("sku"))
        .distinct()
    )
    parent_keys = skus.select(
        F.col("sku").alias(column), F.lit(True).alias("has_parent")
    )
    joined = salted_join(edges, parent_keys, column, "left", spread_by=TOKEN_ORDER)
    is_orphan = F.isnotnull(column) & F.isnull("has_parent")
    return with_violation(joined, is_orphan, column, "unknown_parent").drop(
        "has_parent"
    )


def catalog_load(
    spark: SparkSession,
    data_dir: str,
    store: str = MAIN_STORE,
    from_tabs: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one store's catalog from its sheets or CSV tabs, and return the inserted rows with their table name."""
    catalog.validate_store(store)
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    sheets = (
        read_sheets_from_tabs(spark, data_dir)
        if from_tabs
        else read_sheets(spark, data_dir)
    )
    versions = {name: table.version() for name, table in warehouse.tables().items()}
    load_catalog(warehouse, *sheets, store)

    def read_inserted(name: str) -> DataFrame:
        return (
            warehouse.tables()[name]
            .appended(versions[name])
            .withColumn("table_name", F.lit(name))
        )

    edges = read_inserted("kits_content").withColumnRenamed("kit_sku", "sku")
    inserted = (
        read_inserted("kits")
        .union(read_inserted("products"))
        .unionByName(edges, allowMissingColumns=True)
    )
    return inserted.select("table_name", "sku", "product_sku", "name", "quantity")
