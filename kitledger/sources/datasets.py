"""Readers for the tables in a data directory.

Each table is either a Parquet file or directory named `<table>.parquet`, or a `<table>/` directory written by
this library's jobs. A warehouse root or a landing directory is therefore also a valid data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from kitledger import filesystem, schemas
from kitledger.operators.constraints import with_missing_as_null
from kitledger.operators.skew import repartition_small_scan
from kitledger.sources.page_files import read_page_files
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse

PAGE_FILES = "page_files"

SCHEMAS = {
    "order_pages": schemas.ORDER_PAGES,
    "staged_customers": schemas.STAGED_CUSTOMERS,
    "staged_lines": schemas.STAGED_LINES,
    "kit_sheet": schemas.KIT_SHEET,
    "product_sheet": schemas.PRODUCT_SHEET,
    "csv_files": schemas.CSV_FILES,
    "wh_customers": schemas.CUSTOMERS,
    "wh_products": schemas.PRODUCTS,
    "wh_kits": schemas.KITS,
    "wh_kits_content": schemas.KITS_CONTENT,
    "wh_order_lines": schemas.ORDER_LINES,
}


def landing_table(spark: SparkSession, data_dir: str) -> Table:
    """Return the landing table for fetched pages, using `order_pages.parquet` as its base data if present."""
    parquet_path = f"{data_dir}/order_pages.parquet"
    base_path = parquet_path if filesystem.exists(spark, parquet_path) else None
    return Table(
        spark, f"{data_dir}/order_pages", schemas.ORDER_PAGES, ("page_id",), base_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises an error if it is missing from `data_dir`."""
    schema = SCHEMAS[name]
    if name == "order_pages" and filesystem.exists(spark, f"{data_dir}/{PAGE_FILES}"):
        if conflicting_paths := filesystem.glob(
            spark, f"{data_dir}/{{{name},{name}.parquet}}"
        ):
            raise ValueError(
                f"{PAGE_FILES} and {conflicting_paths[0]} number their pages apart; keep them in two data folders."
            )
        return read_page_files(spark, f"{data_dir}/{PAGE_FILES}")
    if name == "order_pages" and filesystem.exists(spark, f"{data_dir}/{name}"):
        return landing_table(spark, data_dir).read()
    if name.startswith("wh_") and Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).table_named(name).read().select(*schema.names)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_cleaned_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staged table or a sheet, converting missing-value markers to null."""
    return with_missing_as_null(read_table(spark, data_dir, name), keep=["store"])


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned kit sheet and product sheet."""
    return read_cleaned_table(spark, data_dir, "kit_sheet"), read_cleaned_table(
        spark, data_dir, "product_sheet"
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_order_lines")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed pages, repartitioning small scans so that parsing uses every core."""
    return repartition_small_scan(read_table(spark, data_dir, "order_pages"), "page_id")
