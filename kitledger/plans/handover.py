"""Publish staged rows for downstream tools: three CSV files per window, named only by kind and window."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import window_label
from kitledger.operators.lines import with_customer_ids
from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.scratch import checkpoint, new_scratch_path
from kitledger.sources.datasets import read_cleaned_table, read_table
from kitledger.sources.named_files import (
    csv_record,
    read_named_files,
    write_named_files,
)

# File kind -> (file name template taking the window label, header columns).
FILE_SPECS = {
    "customers": ("customers_%s.csv", CUSTOMER_FILE_COLUMNS),
    "orders": ("orders_%s.csv", ORDER_FILE_COLUMNS),
    "resolved": ("orders_%s_processed.csv", RESOLVED_FILE_COLUMNS),
}


def publish_windows(
    customers: DataFrame, lines: DataFrame, stored_customers: DataFrame, folder: str
) -> list[str]:
    """Write the files for every window in the staged `customers` and `lines`, and return the window labels.

    A file with no rows contains only its header. Files of other windows are left unchanged, and rows are not validated.
    """
    label_dfs = [
        staged.select(window_label().alias("label")) for staged in (customers, lines)
    ]
    windows = checkpoint(reduce(DataFrame.union, label_dfs).distinct())
    customer_ids = stored_customers.groupBy("cpf").agg(F.min("id").alias("customer_id"))
    rows_by_kind = {
        "customers": customers,
        "orders": lines,
        "resolved": with_customer_ids(lines, customer_ids, ["row_id"]),
    }
    record_dfs = []
    for kind, (name_template, header) in FILE_SPECS.items():
        record_dfs.append(
            rows_by_kind[kind].select(
                F.format_string(name_template, window_label()),
                "row_id",
                csv_record(header),
            )
        )
        record_dfs.append(
            windows.select(
                F.format_string(name_template, "label"),
                F.lit(None),
                F.lit(",".join(header)),
            )
        )
    write_named_files(
        reduce(DataFrame.union, record_dfs).toDF("file_name", "position", "record"),
        folder,
    )
    return [label for (label,) in windows.collect()]


def compute_file_checksums(
    spark: SparkSession, folder: str, labels: list[str]
) -> DataFrame:
    """Compute checksums for each published file of the given windows, based on record count, text length and order."""
    file_dfs = [
        read_named_files(
            spark, folder, [name_template % label for label in labels], len(header)
        ).withColumn("kind", F.lit(kind))
        for kind, (name_template, header) in FILE_SPECS.items()
    ]
    length = F.length(F.concat_ws("", "cells"))
    null_count = F.size(F.filter("cells", F.isnull))
    grouped_with_headers = reduce(DataFrame.union, file_dfs).groupBy(
        "file_name", "kind"
    )
    checksums = grouped_with_headers.agg(
        F.array_join(F.min_by("cells", "position"), ",").alias("header"),
        (F.count("*") - 1).alias("records"),
        F.sum(null_count).alias("empty_cells"),
        (F.sum(length) - F.min_by(length, "position")).alias("text_length"),
        (F.sum(length * F.col("position")) - F.sum(length) * F.min("position")).alias(
            "ordered_length"
        ),
    )
    return checkpoint(checksums)


def publish_window_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current customers, orders and resolved CSV files per window, and read them back to return checksums."""
    folder = output_dir or new_scratch_path(spark, "window-files")
    customers, lines = (
        read_cleaned_table(spark, data_dir, name)
        for name in ("staged_customers", "staged_lines")
    )
    labels = publish_windows(
        customers, lines, read_table(spark, data_dir, "wh_customers"), folder
    )
    return compute_file_checksums(spark, folder, labels)
