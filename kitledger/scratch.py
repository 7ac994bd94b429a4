"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kitledger import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kitledger-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage. Best for narrow DataFrames that are read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "rows")
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a scratch directory that is deleted when the context exits."""
    scratch_dir = new_scratch_path(rows.sparkSession, "working-copy")
    try:
        yield materialize(rows, scratch_dir)
    finally:
        fs, path = filesystem.resolve_path(rows.sparkSession, scratch_dir)
        fs.delete(path, True)


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes each loop iteration, then deletes the previous iteration's output."""
    scratch_dirs: list[str] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        scratch_dirs.append(new_scratch_path(rows.sparkSession, "pass"))
        materialized = materialize(rows, scratch_dirs[-1])
        if len(scratch_dirs) > 1:
            fs, path = filesystem.resolve_path(rows.sparkSession, scratch_dirs.pop(0))
            fs.delete(path, True)
        return materialized

    return materialize_iteration
