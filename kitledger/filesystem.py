"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = resolve_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file; fail if it already exists."""
    fs, path = resolve_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def concatenate_files(spark: SparkSession, parts: Sequence[str], location: str) -> None:
    """Stream `parts`, in order, into a new file on the same file system; fail if it already exists."""
    fs, path = resolve_path(spark, location)
    with closing(fs.create(path, False)) as target:
        for part in parts:
            with closing(fs.open(resolve_path(spark, part)[1])) as source:
                source.transferTo(target)


def atomic_replace(spark: SparkSession, finished_file: str, location: str) -> None:
    """Atomically rename a fully written file to `location`, so readers see the complete old or new version."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = (
        hadoop.Path(qualify_path(spark, name)) for name in (finished_file, location)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source, target, options)
