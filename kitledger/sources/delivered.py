"""Readers for externally delivered CSV files: exported sheet tabs and staging files from other systems.

Each file has its own header, with the required columns in any order. Spark's CSV reader applies one column
order to all files and does not number records, so these files are read as text and parsed with two regexes
instead. Cells may contain line breaks, so a single task splits each file into records, which are then
repartitioned across all tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger import filesystem
from kitledger.functions.text import missing_to_null
from kitledger.operators.ordered import with_row_numbers
from kitledger.operators.skew import repartition_across_tasks
from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.sources.datasets import read_table
from kitledger.sources.outputs import write_split_by_outcome

# Possessive quantifiers never backtrack, so a cell of any length matches in linear time without a stack overflow.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
RECORDS_PER_CHUNK = 500


@dataclass(frozen=True)
class FileLayout:
    """A kind of CSV file, with a regex for its standard file name and a header regex for each string column."""

    kind: str
    file_name: str
    headers: Mapping[str, str]


FILENAME_WINDOW_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})_to_([0-9]{4}-[0-9]{2}-[0-9]{2})"

CUSTOMER_FILE_LAYOUT = FileLayout(
    "customers",
    rf"customers_{FILENAME_WINDOW_PATTERN}\.csv",
    {c: c for c in CUSTOMER_FILE_COLUMNS},
)
ORDER_FILE_LAYOUT = FileLayout(
    "orders",
    rf"orders_{FILENAME_WINDOW_PATTERN}\.csv",
    {c: c for c in ORDER_FILE_COLUMNS},
)
RESOLVED_FILE_LAYOUT = FileLayout(
    "resolved",
    rf"orders_{FILENAME_WINDOW_PATTERN}_processed.*\.csv",
    {c: c for c in RESOLVED_FILE_COLUMNS},
)

# Sheet tab headers are in Portuguese. Each store prefixes the "description" header with its own name.
KIT_TAB_LAYOUT = FileLayout(
    "kit_tab",
    r"kits_.*\.csv",
    {"sku": "SKU", "name": ".*Descrição", "kit_composition": "SKU dos Componentes"},
)
PRODUCT_TAB_LAYOUT = FileLayout(
    "product_tab", r"products_.*\.csv", {"sku": "SKU", "name": ".*Descrição"}
)


def anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A{pattern}\z"


def _infer_file_kind(file_name: Column) -> Column:
    """Infer the file kind from the prefix of a CSV file name, or return null if no prefix matches."""
    prefixes = [
        (CUSTOMER_FILE_LAYOUT, "customers"),
        (RESOLVED_FILE_LAYOUT, "orders.*_processed"),
        (ORDER_FILE_LAYOUT, "orders"),
        (KIT_TAB_LAYOUT, "kits"),
        (PRODUCT_TAB_LAYOUT, "products"),
    ]
    return F.coalesce(
        *[
            F.when(
                file_name.rlike(anchor_pattern(rf"(?i){prefix}.*\.csv")), layout.kind
            )
            for layout, prefix in prefixes
        ]
    )


def read_folder(
    spark: SparkSession, input_dir: str, layout: FileLayout, after: int = 0
) -> DataFrame:
    """Recursively read the files of one kind under `input_dir`, assigning IDs from `after` + 1 in path order.

    Unrecognized files are numbered last and have a null `kind`, so that every import quarantines them.
    """
    all_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    file_name = F.substring_index("path", "/", -1)
    files = all_files.withColumn("kind", _infer_file_kind(file_name)).filter(
        F.isnull("kind") | (F.col("kind") == layout.kind)
    )
    file_ids = with_row_numbers(
        files.select("kind", "path"),
        [F.asc_nulls_last("kind"), "path"],
        "file_id",
        after,
    )
    return files.join(file_ids.drop("kind"), "path").select(
        "file_id",
        "kind",
        file_name.alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )


def read_delivered_files(
    spark: SparkSession, data_dir: str, layout: FileLayout
) -> DataFrame:
    """Read the files of one kind from the `csv_files.parquet` table, then from the `csv_files/` drop directory."""
    drop_dir = f"{data_dir}/csv_files"
    has_drop_dir = filesystem.exists(spark, drop_dir)
    if has_drop_dir and not filesystem.exists(spark, f"{drop_dir}.parquet"):
        return read_folder(spark, drop_dir, layout)
    table = read_table(spark, data_dir, "csv_files")
    files = table.filter(F.col("kind") == layout.kind)
    if has_drop_dir:
        max_file_id = table.agg(F.zeroifnull(F.max("file_id"))).first()[0]
        files = files.unionByName(
            read_folder(spark, drop_dir, layout, after=max_file_id)
        )
    return files


def _split_record(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(
            cell
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})")),
        unquote,
    )


def _find_header_index(header_column: str, pattern: str) -> Column:
    """Return the index of the first header cell that matches `pattern`, or -1 if none does."""
    matches = F.transform(
        header_column, lambda cell: cell.rlike(anchor_pattern(pattern))
    )
    return F.zeroifnull(F.array_position(matches, True)).cast("int") - 1


def parse_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse files into one row per record, with `record_pos` and the layout's columns as strings (null if missing).

    Invalid rows have a `reason` and their `raw_text`. A record with `too_many_cells` keeps its `record_pos`,
    while a file with a `missing_header` or an `unknown_kind` produces a single row for the whole file.
    """
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    text_without_bom = F.regexp_replace("csv_text", r"\A\x{FEFF}", "")
    header_indexes = F.array(
        *[_find_header_index("header", pattern) for pattern in layout.headers.values()]
    )
    is_valid_file = F.isnotnull("kind") & (F.array_min("indexes") >= 0)
    files_with_header = (
        files.withColumn(
            "records", F.regexp_extract_all(text_without_bom, F.lit(RECORD_PATTERN), 0)
        )
        .withColumn("header", _split_record(F.get("records", 0)))
        .withColumn("indexes", header_indexes)
    )
    data_records = F.slice("records", 2, F.size("records"))
    records = files_with_header.withColumn("width", F.size("header")).select(
        *metadata_columns,
        "indexes",
        "width",
        F.posexplode(
            F.when(is_valid_file, data_records).otherwise(F.array("csv_text"))
        ).alias("record_pos", "record"),
    )
    records = repartition_across_tasks(
        records, "file_id", F.floor(F.col("record_pos") / RECORDS_PER_CHUNK)
    )
    file_error = F.when(F.isnull("kind"), "unknown_kind").when(
        ~is_valid_file, "missing_header"
    )
    reason = file_error.when(F.size("cells") > F.col("width"), "too_many_cells")
    cells_by_column = {
        name: F.get("cells", F.get("indexes", index))
        for index, name in enumerate(layout.headers)
    }
    return records.withColumn(
        "cells", F.when(is_valid_file, _split_record(F.col("record")))
    ).select(
        *metadata_columns,
        F.when(is_valid_file, F.col("record_pos")).alias("record_pos"),
        *[missing_to_null(cell).alias(name) for name, cell in cells_by_column.items()],
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("record")).alias("raw_text"),
    )


def quarantine_invalid_records(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records and quarantined files and records to `output_dir`, and return the valid records."""
    imported, _ = write_split_by_outcome(
        parsed, output_dir, F.isnull("reason"), ("imported", "quarantined")
    )
    return imported.drop("reason", "raw_text")
