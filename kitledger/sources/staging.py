"""The staging area: CSV files with headers, partitioned by window, for users and tools outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitledger import filesystem
from kitledger.operators.constraints import with_missing_as_null
from kitledger.operators.skew import repartition_for_write
from kitledger.schemas import (
    BIGINT,
    CUSTOMER_FILE_COLUMNS,
    INT,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
    TEXT,
    columns,
)
from kitledger.sources.writes import UPSERT, commit_write, list_commits

WINDOW = "batch_label"


def _build_file_schema(*names: str) -> StructType:
    """Build a schema with numeric IDs and positions. Other columns stay strings until a load validates them."""
    int_types = dict(
        order_id=BIGINT,
        customer_id=BIGINT,
        page_id=BIGINT,
        row_id=BIGINT,
        order_pos=INT,
        item_pos=INT,
    )
    return columns(**{name: int_types.get(name, TEXT) for name in names})


# Spark does not guarantee row order, so line files include the position columns that downstream steps sort by.
CUSTOMER_FILE_SCHEMA = _build_file_schema(*CUSTOMER_FILE_COLUMNS)
LINE_FILE_SCHEMA = _build_file_schema(
    *ORDER_FILE_COLUMNS, "page_id", "order_pos", "item_pos"
)
RESOLVED_FILE_SCHEMA = _build_file_schema(*RESOLVED_FILE_COLUMNS, "row_id", "item_pos")

# Standard CSV with quotes escaped by doubling. No trimming: surrounding whitespace is significant in a CPF or SKU.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def write_windows(
    df: DataFrame, folder: str, header: Sequence[str], windows: DataFrame | None = None
) -> None:
    """Stage `df` partitioned by `batch_label`. A rerun replaces only the partitions present in its data.

    Any of the run's `windows` that have no rows are also replaced, with a header-only file.
    """
    empty_windows = (
        []
        if windows is None
        else windows.select(WINDOW).subtract(df.select(WINDOW).distinct()).collect()
    )
    header_files = {
        f"{WINDOW}={label}/header.csv": ",".join(header) + "\n"
        for (label,) in empty_windows
    }
    writer = (
        repartition_for_write(df.select(*header, WINDOW), WINDOW)
        .write.format("csv")
        .options(**CSV_OPTIONS)
    )
    commit_write(
        df.sparkSession,
        writer.partitionBy(WINDOW),
        folder,
        UPSERT,
        small_files=header_files,
    )


def list_window_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return each window's partition folder from the latest commit that contains the window."""
    commits = list_commits(spark, folder)
    if not commits:
        raise FileNotFoundError(f"Nothing has been staged in {folder}.")
    latest = {}
    for commit in commits:
        latest |= {
            path.rpartition("/")[2]: path
            for path in filesystem.glob(spark, f"{commit.folder}/{WINDOW}=*")
        }
    return list(latest.values())


def read_windows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all staged windows, adding their start and end dates and converting missing values to null.

    A file whose header does not match `schema` fails the read instead of silently misaligning columns.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        basePath=folder,
    )
    df = reader.schema(columns(schema, batch_label=TEXT)).csv(
        list_window_folders(spark, folder)
    )
    return with_missing_as_null(
        df.select(*schema.names, WINDOW), keep=[WINDOW]
    ).withColumns(
        {
            "batch_start": F.substring_index(WINDOW, "_to_", 1).cast("date"),
            "batch_end": F.substring_index(WINDOW, "_to_", -1).cast("date"),
        }
    )
