"""Corpus table readers and column expressions shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.operators.keys import MAX_BROADCAST_KEYS

# Up to this size, shuffling a table is cheaper than processing it in too few partitions to use every core.
SMALL_TABLE_BYTES = 256 << 20
# A task holds three off-heap copies of each batch of texts. Spark's default batch size is four times this value.
BATCH_BYTES = 15 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(read(spark, data_dir, "documents"))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Prepare `docs` for full-text processing by repartitioning a small table that has fewer files than cores.

    Also caps the size of the Arrow batches sent to Python, unless the session already sets a limit.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )
    return (
        docs.repartition(num_cores, "doc_id")
        if is_small and len(docs.inputFiles()) < num_cores
        else docs
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold from 0 to `num_folds - 1`, for holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def row_key() -> Column:
    """Return a non-null join key that also distinguishes texts with a null or duplicate `doc_id`."""
    return F.xxhash64("doc_id", "text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"),
        row_key().alias("key"),
        sanitize_text().alias("text"),
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count `keys` and add a broadcast hint if they fit; otherwise joins shuffle. Assumes narrow, fixed-width rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct (`doc_id`, `key`, `text`) rows of the documents whose `key` is in `candidates`."""
    candidate_keys = broadcast_if_small(candidates.select("key").distinct())
    return select_keyed_texts(docs).join(candidate_keys, "key", "left_semi").distinct()
