"""An append-only commit log that updates a folder without overwriting, renaming or deleting existing files.

Each write goes to a new numbered subfolder and is committed only once Spark creates its `_SUCCESS` marker. Writes
are therefore atomic for readers, on both HDFS and object stores. Assumes a single writer at a time.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from kitledger import filesystem

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"


class Commit(NamedTuple):
    folder: str
    number: int
    kind: str
    label: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """Return the completed commits, oldest first."""
    markers = filesystem.glob(spark, f"{folder}/write=*/_SUCCESS")
    matches = [
        re.fullmatch(r"(.*/write=(\d+)\.(\w+)\.(.*)\.\w+)/_SUCCESS", marker)
        for marker in markers
    ]
    return [Commit(match[1], int(match[2]), match[3], match[4]) for match in matches]


def commit_write(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    kind: str,
    label: str = "",
    small_files: Mapping[str, str] | None = None,
) -> None:
    """Save the data and any `small_files` as the folder's next commit, unless `label` is already committed."""
    commits = list_commits(spark, folder)
    if label and any(commit.label == label for commit in commits):
        return
    commit_number = commits[-1].number + 1 if commits else 1
    commit_folder = (
        f"{folder}/write={commit_number:09d}.{kind}.{label}.{uuid4().hex[:8]}"
    )
    for name, text in (small_files or {}).items():
        filesystem.create_text_file(spark, f"{commit_folder}/{name}", text)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).mode(
        "append"
    ).save(commit_folder)
