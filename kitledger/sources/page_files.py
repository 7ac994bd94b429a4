"""Read feed pages that an external tool has saved as individual JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.schemas import ORDER_PAGES

PAGES_PER_FETCH = 10_000_000
PAGE_PATH_PATTERN = (
    r"/([0-9-]{10})_to_([0-9-]{10})/fetch-([0-9]+)/page-([0-9]+)\.json\z"
)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<start>_to_<end>/fetch-<number>/page-<number>.json` files into the landing table schema.

    The window and page number are parsed from the path, so a JSON file with any other name fails the read.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[jJ][sS][oO][nN]"
    )
    invalid_path_error = F.raise_error(
        F.concat(F.lit("This page file is not named like one: "), "path")
    )
    path = F.when(F.col("path").rlike(PAGE_PATH_PATTERN), F.col("path")).otherwise(
        invalid_path_error
    )
    path_columns = [
        F.regexp_extract(path, PAGE_PATH_PATTERN, group)
        .cast(ORDER_PAGES[name].dataType)
        .alias(name)
        for group, name in enumerate(
            ("batch_start", "batch_end", "fetch_id", "page"), start=1
        )
    ]
    pages = reader.load(folder).select(
        *path_columns,
        F.col("modificationTime").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    page_id = F.col("fetch_id") * PAGES_PER_FETCH + F.col("page")
    return pages.withColumn("page_id", page_id).select(*ORDER_PAGES.names)
