"""Repair jobs for duplicate lines, duplicate customers, mistyped or unnamed kits, and stale kit contents.

Each job is idempotent, and writes new files while leaving the old ones in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.measures import total
from kitledger.functions.text import ascii_upper, extract_digits, strip
from kitledger.operators.catalog import (
    EDGE_KEY,
    tokenize_compositions,
    select_listed_kits,
)
from kitledger.operators.constraints import is_valid, validate_rows
from kitledger.operators.keys import split_by_id
from kitledger.operators.skew import repartition_for_write, salted_join
from kitledger.reports.catalog import drift, likely_meant
from kitledger.rules import KIT_CONTENT_RULES, KIT_NAME_MAX_LENGTH
from kitledger.schemas import BIGINT, KITS_CONTENT, LINE_KEY, ORDER_LINES, TEXT, columns
from kitledger.scratch import checkpoint, materialize
from kitledger.sources.datasets import read_cleaned_table, read_sheets
from kitledger.sources.table import MONTH, Table
from kitledger.sources.warehouse import Warehouse


def _find_duplicates(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the (id, key) rows that duplicate the key of a lower id, with the key's lowest id as `first_id`."""
    key_counts = df.groupBy(*key).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        df, key_counts.filter(F.col("copies") > 1), key, "inner", spread_by=["id"]
    )
    return duplicates.filter(F.col("id") > F.col("first_id"))


def _reassign_lines(
    warehouse: Warehouse, column: str, mapping: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Remap the order lines' `column` from `old_col` to `new_col` values; return `mapping` with `moved_lines` counts."""
    lookup = mapping.select(F.col(old_col).alias(column), new_col)
    joined = salted_join(
        warehouse.orders.read(), lookup, column, "left", spread_by=["id"]
    )
    if not mapping.isEmpty():
        warehouse.orders.replace(
            repartition_for_write(
                joined.withColumn(column, F.coalesce(new_col, column)), MONTH
            )
        )
    moved_counts = (
        joined.filter(F.isnotnull(new_col))
        .groupBy(F.col(column).alias(old_col))
        .count()
    )
    return mapping.join(moved_counts, old_col, "left").select(
        *mapping.columns, F.zeroifnull("count").alias("moved_lines")
    )


def removed_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("removed_lines", ORDER_LINES, "id", *LINE_KEY)


def deduplicate_order_lines(warehouse: Warehouse) -> DataFrame:
    """Keep only the first stored line per (order_id, item_pos); return monthly kept and removed line and unit counts.

    Duplicates are backed up to `removed_lines` first, so an interrupted run loses no data.
    """
    lines = warehouse.orders.read()
    line_keys = lines.filter(F.isnotnull("order_id")).select("id", *LINE_KEY)
    duplicates, deduplicated = split_by_id(
        lines, materialize(_find_duplicates(line_keys, LINE_KEY).select("id"))
    )
    removed_lines = checkpoint(duplicates)
    removed_lines_table(warehouse).insert_absent(removed_lines)
    warehouse.orders.replace(deduplicated)

    is_kept = F.col("kept")
    kept_lines = warehouse.orders.read().select(
        MONTH, "quantity", F.lit(True).alias("kept")
    )
    by_month = kept_lines.union(
        removed_lines.select(MONTH, "quantity", F.lit(False))
    ).groupBy(MONTH)
    return by_month.agg(
        F.count_if(is_kept).alias("kept_lines"),
        total(F.when(is_kept, F.col("quantity"))).alias("kept_units"),
        F.count_if(~is_kept).alias("removed_lines"),
        total(F.when(~is_kept, F.col("quantity"))).alias("removed_units"),
    )


def find_cpf_variants(customers: DataFrame) -> DataFrame:
    """Return customers whose CPF digits match an earlier customer's, with the lowest matching id as `survivor_id`."""
    normalized = customers.select(
        "id", extract_digits("cpf").alias("cpf_digits")
    ).filter(F.col("cpf_digits") != "")
    variants = _find_duplicates(normalized, ("cpf_digits",))
    return variants.select(
        F.col("id").alias("merged_id"),
        F.col("first_id").alias("survivor_id"),
        "cpf_digits",
    )


def merge_variant_customers(warehouse: Warehouse) -> DataFrame:
    """Merge the customers from `find_cpf_variants` into their survivors; return them with `moved_lines` counts.

    Lines are reassigned before customers are deleted, so no line is ever orphaned.
    """
    customers = warehouse.customers.read()
    variants = materialize(find_cpf_variants(customers))
    report = _reassign_lines(
        warehouse, "customer_id", variants, "merged_id", "survivor_id"
    )
    warehouse.customers.replace(
        customers.join(variants, F.col("id") == F.col("merged_id"), "left_anti")
    )
    return report


def moved_lines_table(warehouse: Warehouse) -> Table:
    """Return the audit table of lines reassigned by kit merges, with the old `kit_sku` and the new `match_sku`."""
    return warehouse.side_table(
        "moved_lines", columns(id=BIGINT, kit_sku=TEXT, match_sku=TEXT)
    )


def merge_typo_kits(
    warehouse: Warehouse, kit_sheet: DataFrame, product_sheet: DataFrame
) -> DataFrame:
    """Merge each inferred kit into its unambiguous catalog match; return the merged kits with `moved_lines` counts.

    The match is the only kit whose SKU differs just in case and surrounding whitespace, or else the only one within
    one typo. Kits that are listed in a sheet or have stored contents are not merged. The lines' original SKUs are
    backed up before they are reassigned.
    """
    kits = warehouse.kits.read()
    normalized_sku = ascii_upper(strip("sku")).alias("form")
    variant_counts = (
        kits.filter(~F.col("name").eqNullSafe(""))
        .groupBy(normalized_sku)
        .agg(F.count("*").alias("spellings"))
    )
    matches = (
        likely_meant(kits)
        .select("*", normalized_sku)
        .join(variant_counts, "form", "left")
    )
    unique_matches = matches.filter(F.coalesce("spellings", "matches") == 1)
    known_skus = kit_sheet.select("sku").union(product_sheet.select("sku"))
    known_skus = known_skus.union(
        warehouse.kits_content.read().select("kit_sku")
    ).distinct()
    typos = materialize(
        unique_matches.join(known_skus, "sku", "left_anti").select("sku", "match_sku")
    )

    sku_mapping = typos.withColumnRenamed("sku", "kit_sku")
    affected_lines = salted_join(
        warehouse.orders.read(), sku_mapping, "kit_sku", "inner", spread_by=["id"]
    )
    moved_lines_table(warehouse).insert_absent(affected_lines)
    report = _reassign_lines(warehouse, "kit_sku", typos, "sku", "match_sku")
    warehouse.kits.replace(kits.join(typos, "sku", "left_anti"))
    return report


def infer_kit_names(kits: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each unnamed kit's most frequent name in `lines`, breaking ties by the name that sorts first."""
    unnamed_kits = kits.filter(F.coalesce("name", F.lit("")) == "")
    named_lines = lines.filter(F.length("kit_name") <= KIT_NAME_MAX_LENGTH)
    name_counts = named_lines.groupBy(F.col("kit_sku").alias("sku"), "kit_name").agg(
        F.count("*").alias("votes")
    )
    top_names = name_counts.groupBy("sku").agg(
        F.min_by("kit_name", F.struct(-F.col("votes"), "kit_name")).alias("elected"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("all_votes"),
    )
    return unnamed_kits.join(top_names, "sku", "left").select(
        "sku",
        F.coalesce("elected", "name").alias("name"),
        F.zeroifnull("votes").alias("votes"),
        F.zeroifnull("all_votes").alias("all_votes"),
    )


def backfill_kit_names(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the names from `infer_kit_names` into the kit table and return them. Named kits are left unchanged."""
    names = checkpoint(infer_kit_names(warehouse.kits.read(), lines))
    warehouse.kits.upsert(names.filter(F.col("votes") > 0))
    return names


def replaced_contents_table(warehouse: Warehouse) -> Table:
    """Return the backup table with the previous values of components that a sheet sync removed or changed."""
    return warehouse.side_table("replaced_contents", KITS_CONTENT)


def find_suspect_kits(
    kit_sheet: DataFrame, product_sheet: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return each `kit_sku` whose composition may contain a typo, with the alphabetically first reason as `held_back`.

    The reason is either an invalid token or an `unlisted_component`: one that appears in neither a sheet nor the
    kit's stored contents, such as a misspelled SKU or a SKU concatenated with its quantity.
    """
    tokens = validate_rows(
        tokenize_compositions(select_listed_kits(kit_sheet)), KIT_CONTENT_RULES
    )
    listed_skus = kit_sheet.select("sku").union(product_sheet.select("sku")).distinct()
    joined = salted_join(
        tokens.join(
            contents.select(*EDGE_KEY, F.lit(True).alias("stored")),
            list(EDGE_KEY),
            "left",
        ),
        listed_skus.select(
            F.col("sku").alias("product_sku"), F.lit(True).alias("listed")
        ),
        "product_sku",
        "left",
        spread_by=["row_id"],
        sample_from=tokens,
    )
    unlisted_reason = F.when(
        F.coalesce("stored", "listed").isNull(), "unlisted_component"
    )
    reason = F.coalesce("rule", F.when(~is_valid(), "too_long"), unlisted_reason)
    return joined.groupBy("kit_sku").agg(F.min(reason).alias("held_back")).dropna()


def sync_contents_from_sheet(
    warehouse: Warehouse, kit_sheet: DataFrame, product_sheet: DataFrame
) -> DataFrame:
    """Sync the contents of kits whose sheet composition changed; return each with its component and unit counts.

    Kits flagged by `find_suspect_kits` are reported but not updated, and replaced rows are backed up first. Contents
    have no history, so product demand for past orders is then also reported using the new contents.
    """
    contents = warehouse.kits_content.read()
    suspect_kits = find_suspect_kits(kit_sheet, product_sheet, contents)
    diffs = materialize(
        salted_join(
            drift(kit_sheet, contents),
            suspect_kits,
            "kit_sku",
            "left",
            spread_by=["product_sku"],
        )
    )
    changes = diffs.filter(F.isnull("held_back"))
    if not changes.isEmpty():
        old_rows, new_rows = (
            changes.select(*EDGE_KEY, F.col(quantity_col).alias("quantity")).dropna()
            for quantity_col in ("stored_quantity", "sheet_quantity")
        )
        replaced_contents_table(warehouse).insert_absent(old_rows)
        warehouse.products.insert_absent(
            new_rows.selectExpr("product_sku AS sku", "NULL AS name").distinct()
        )
        warehouse.kits_content.replace(
            contents.join(changes, list(EDGE_KEY), "left_anti").unionByName(new_rows)
        )

    by_kit = warehouse.kits_content.read().groupBy("kit_sku")
    kit_sizes = by_kit.agg(
        F.count("*").alias("components"), F.sum("quantity").alias("units")
    )
    change_counts = diffs.groupBy("kit_sku", "held_back").agg(
        F.count("*").alias("changes")
    )
    return change_counts.join(kit_sizes, "kit_sku")


def remove_reloaded_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove lines duplicated by reloaded windows from the fact table, and report what was removed."""
    return deduplicate_order_lines(Warehouse.adopt(spark, data_dir, output_dir))


def merge_cpf_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge customers stored under different formats of the same CPF, and reassign their lines to the survivor."""
    return merge_variant_customers(Warehouse.adopt(spark, data_dir, output_dir))


def merge_mistyped_kits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign the lines of each mistyped SKU to its unambiguous catalog match."""
    return merge_typo_kits(
        Warehouse.adopt(spark, data_dir, output_dir), *read_sheets(spark, data_dir)
    )


def name_inferred_kits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing kit names from the names on the staged lines."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    return backfill_kit_names(
        warehouse, read_cleaned_table(spark, data_dir, "staged_lines")
    )


def sync_kit_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored contents of changed kits with the current kit sheet."""
    return sync_contents_from_sheet(
        Warehouse.adopt(spark, data_dir, output_dir), *read_sheets(spark, data_dir)
    )
