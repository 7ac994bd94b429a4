"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory that also holds `labels` and `benchmark`.
Its output is materialized as Parquet in the shared checkpoint directory and read back as the next stage's input, so
losing an executor only recomputes tasks of the current stage.

Every stage except the last preserves its input columns. Null and empty texts pass through and produce no tokens,
duplicate rows are removed by the second stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.bpe import BpeCodec
from kitledger.llm.corpus import prepare_documents, read, sanitize_text
from kitledger.llm.decontamination import drop_contaminated
from kitledger.llm.jaccard_join import drop_near_duplicates
from kitledger.llm.queries import learn_toxicity
from kitledger.llm.secret_scan import redact_secrets
from kitledger.llm.toxicity import drop_toxic
from kitledger.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(prepare_documents(docs), learn_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(prepare_documents(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(prepare_documents(docs), read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live. No documents are dropped."""
    return redact_secrets(prepare_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to its text)."""
    sanitized_df = prepare_documents(docs).select(
        "doc_id", "lang", "source", sanitize_text().alias("text")
    )
    return sanitized_df.withColumn(
        "trip", BpeCodec(spark).round_trip(F.col("text"))
    ).select(
        "doc_id",
        "lang",
        "source",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == F.col("text")).alias("lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
