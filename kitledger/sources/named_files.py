"""Read and write single CSV files with fixed names, for tools that cannot read Spark's part-file directories.

Records are range-partitioned, sorted and written in parallel. If a file spans several partitions, its part files are
then concatenated byte for byte. Files are assembled in a hidden temporary folder next to their targets and then
renamed into place, which is atomic on HDFS and local filesystems.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger import filesystem
from kitledger.operators.ordered import POSITION_MASK
from kitledger.schemas import TEXT, columns
from kitledger.sources.staging import CSV_OPTIONS

MAX_CONCURRENT_FILES = 16


def csv_record(column_names: Sequence[str]) -> Column:
    """Format the columns as one CSV record. Nulls become empty fields, and fields are quoted only when needed."""

    def format_field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast(TEXT), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, column_names))


def _parse_file_name(part: str) -> str:
    return part.split("/")[-2].removeprefix("file_name=")


def _part_sort_key(part: str) -> tuple[str, int]:
    return _parse_file_name(part), int(part.split("/")[-1].split("-")[1])


def write_named_files(records: DataFrame, folder: str) -> None:
    """Write one file per `file_name` to `folder`, with its `record` values sorted by `position`, nulls first."""
    spark = records.sparkSession
    temp_folder = f"{folder}/_writing-{uuid4().hex}"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = ("file_name", "position")
    sorted_df = records.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)

    def publish_file(parts: list[str]) -> None:
        merged_path = parts[0]
        if len(parts) > 1:
            merged_path = f"{temp_folder}/joined-{uuid4().hex}"
            filesystem.concatenate_files(spark, parts, merged_path)
        filesystem.atomic_replace(
            spark, merged_path, f"{folder}/{_parse_file_name(parts[0])}"
        )

    try:
        sorted_df.drop("position").write.option("maxRecordsPerFile", 0).partitionBy(
            "file_name"
        ).text(temp_folder)
        part_files = sorted(
            filesystem.glob(spark, f"{temp_folder}/file_name=*/part-*"),
            key=_part_sort_key,
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            list(
                pool.map(
                    publish_file,
                    [list(parts) for _, parts in groupby(part_files, _parse_file_name)],
                )
            )
    finally:
        fs, path = filesystem.resolve_path(spark, temp_folder)
        fs.delete(path, True)


def read_named_files(
    spark: SparkSession, folder: str, file_names: Sequence[str], num_columns: int
) -> DataFrame:
    """Return the `file_name`, `position` and `cells` of each record in the given files, including headers.

    Each file is read by a single task, so its records have consecutive `position` values, starting with the header.
    """
    schema = columns(**{f"cell_{index}": TEXT for index in range(num_columns)})
    reader = spark.read.schema(schema).options(
        **{**CSV_OPTIONS, "header": False}, multiLine=True, mode="FAILFAST"
    )
    records = reader.csv(folder).filter(
        F.col("_metadata.file_name").isin(list(file_names))
    )
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    return records.select(
        "_metadata.file_name",
        position.alias("position"),
        F.array(*schema.names).alias("cells"),
    )
