"""Importing delivered CSV files. Every import keeps what it skips in `outcome=quarantined`, with the reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day
from kitledger.functions.readings import parse_timestamp
from kitledger.operators.constraints import (
    VIOLATIONS,
    is_valid,
    rejects,
    validate_rows,
    filter_valid_rows,
    with_violation,
)
from kitledger.operators.lines import find_unknown_kits
from kitledger.operators.ordered import row_count, with_lookbacks, with_row_numbers
from kitledger.operators.skew import salted_join
from kitledger.rules import LINE_RULES, RESOLVED_LINE_RULES, ColumnRule
from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    KIT_SHEET,
    ORDER_FILE_COLUMNS,
    ORDER_LINES,
    PRODUCT_SHEET,
    TEXT,
)
from kitledger.scratch import checkpoint, new_scratch_path
from kitledger.sources import delivered
from kitledger.sources.delivered import (
    read_delivered_files,
    parse_files,
    quarantine_invalid_records,
)
from kitledger.sources.warehouse import Warehouse

RECORD_ORDER = ("file_id", "record_pos")


def parse_window_files(files: DataFrame, layout: delivered.FileLayout) -> DataFrame:
    """Parse staging files, taking the batch window from the file name if both of its dates are valid."""
    pattern = delivered.anchor_pattern(layout.file_name)
    start, end = (
        utc_day(
            parse_timestamp(
                F.concat(
                    F.regexp_extract("file_name", pattern, group), F.lit(" 00:00:00")
                )
            )
        )
        for group in (1, 2)
    )
    window_columns = {
        "batch_start": F.when(end.isNotNull(), start),
        "batch_end": F.when(start.isNotNull(), end),
    }
    return parse_files(files.withColumns(window_columns), layout)


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse order files and cast their values. `unreadable` lists the columns that failed to parse and are null."""
    type_rules = sorted(
        (
            ColumnRule(rule.column, rule.data_type)
            for rule in LINE_RULES
            if rule.data_type != TEXT
        ),
        key=lambda rule: rule.column,
    )
    typed = validate_rows(parse_files(files, delivered.ORDER_FILE_LAYOUT), type_rules)
    return typed.withColumn(
        "unreadable", F.array_join(f"{VIOLATIONS}.column_name", ",")
    ).drop(VIOLATIONS)


def parse_sheet_tabs(files: DataFrame, layout: delivered.FileLayout) -> DataFrame:
    """Parse sheet tabs, extracting `store` from between the file name's first underscore and `.csv`."""
    store = F.get(
        F.regexp_extract_all(
            "file_name", F.lit(delivered.anchor_pattern(r"[^_]*_(.*)\.csv"))
        ),
        0,
    )
    return parse_files(files.withColumn("store", store), layout)


def append_records(warehouse: Warehouse, validated_records: DataFrame) -> DataFrame:
    """Append every valid record of resolved files as an order line, and return the lines with a `new_kit` flag.

    This is not idempotent: a file delivered twice is appended twice. The files have no `item_pos`, so an
    order's records are numbered within their file, which lets later deduplication detect reloaded lines.
    Positions and ids are computed on the key columns only, then joined back to the wide records once.
    """
    order_in_file = F.struct("file_id", "order_id").alias("order_in_file")
    keys = validated_records.select(
        *RECORD_ORDER, "customer_id", order_in_file, is_valid().alias("valid")
    )
    with_positions = with_lookbacks(
        keys, "order_in_file", ["record_pos"], earlier=row_count()
    )
    customer_ids = warehouse.customers.read().select(
        F.col("id").alias("customer_id"), F.lit(True).alias("stored")
    )
    joined = salted_join(
        with_positions,
        customer_ids,
        "customer_id",
        "left",
        spread_by=RECORD_ORDER,
        sample_from=validated_records,
    )
    valid_first_order = [(F.col("valid") & F.isnotnull("stored")).desc(), *RECORD_ORDER]
    item_pos = (
        F.when(F.isnull("order_in_file.order_id"), 0)
        .otherwise(F.col("earlier"))
        .cast("int")
    )
    with_ids = with_row_numbers(
        joined, valid_first_order, "id", after=warehouse.orders.highest("id")
    )
    records = validated_records.join(
        with_ids.select(*RECORD_ORDER, "id", item_pos.alias("item_pos"), "stored"),
        [*RECORD_ORDER],
    )
    is_unknown_customer = F.isnotnull("customer_id") & F.isnull("stored")
    checked = checkpoint(
        with_violation(
            records, is_unknown_customer, "customer_id", "unknown_customer"
        ).drop("stored")
    )

    lines = filter_valid_rows(checked)
    new_kits = checkpoint(find_unknown_kits(lines, warehouse.kits.read()))
    warehouse.rejects.insert_absent(
        rejects(checked, "orders", ["order_id"], F.struct(*RECORD_ORDER))
    )
    warehouse.kits.append(new_kits)
    warehouse.orders.append(lines)

    new_kit_skus = new_kits.select(
        F.col("sku").alias("kit_sku"), F.lit(True).alias("added")
    )
    flagged_lines = salted_join(
        lines, new_kit_skus, "kit_sku", "left", spread_by=["id"]
    )
    return flagged_lines.withColumn("new_kit", F.isnotnull("added")).drop("added")


def import_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import all delivered customer files as one table, preserving leading zeros, quoted values and record order."""
    parsed = parse_window_files(
        read_delivered_files(spark, data_dir, delivered.CUSTOMER_FILE_LAYOUT),
        delivered.CUSTOMER_FILE_LAYOUT,
    )
    records = quarantine_invalid_records(
        parsed, output_dir or new_scratch_path(spark, "customer-files")
    )
    return records.select(
        *RECORD_ORDER, "batch_start", "batch_end", *CUSTOMER_FILE_COLUMNS
    )


def import_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import all delivered order-line files as one typed table, listing unparseable columns in `unreadable`."""
    parsed = parse_order_files(
        read_delivered_files(spark, data_dir, delivered.ORDER_FILE_LAYOUT)
    )
    records = quarantine_invalid_records(
        parsed, output_dir or new_scratch_path(spark, "order-files")
    )
    return records.select(*RECORD_ORDER, *ORDER_FILE_COLUMNS, "unreadable")


def import_catalog_tabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import all exported kit and product tabs as one table, matching columns by header rather than position."""
    kits, products = (
        parse_sheet_tabs(read_delivered_files(spark, data_dir, layout), layout)
        for layout in (delivered.KIT_TAB_LAYOUT, delivered.PRODUCT_TAB_LAYOUT)
    )
    parsed = kits.unionByName(products, allowMissingColumns=True)
    records = quarantine_invalid_records(
        parsed, output_dir or new_scratch_path(spark, "catalog-tabs")
    )
    return records.select(
        *RECORD_ORDER, "kind", "store", "sku", "name", "kit_composition"
    )


def read_sheets_from_tabs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the exported tabs as a kit sheet and a product sheet, with rows numbered in file and record order."""
    rows = with_row_numbers(
        import_catalog_tabs(spark, data_dir), RECORD_ORDER, "row_id"
    )
    return (
        rows.filter(F.col("kind") == delivered.KIT_TAB_LAYOUT.kind).select(
            *KIT_SHEET.names
        ),
        rows.filter(F.col("kind") == delivered.PRODUCT_TAB_LAYOUT.kind).select(
            *PRODUCT_SHEET.names
        ),
    )


def append_resolved_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every valid record of the resolved order files to the fact table, and return the appended lines."""
    warehouse = Warehouse.adopt(spark, data_dir, output_dir)
    parsed = parse_files(
        read_delivered_files(spark, data_dir, delivered.RESOLVED_FILE_LAYOUT),
        delivered.RESOLVED_FILE_LAYOUT,
    )
    validated_records = quarantine_invalid_records(
        validate_rows(parsed, RESOLVED_LINE_RULES), warehouse.new_import_folder()
    )
    lines = append_records(warehouse, validated_records.drop("kind", "file_name"))
    return lines.select(*RECORD_ORDER, *ORDER_LINES.names, "new_kit")
