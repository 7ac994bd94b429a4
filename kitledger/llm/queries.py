"""Queries that run each corpus operator on a full table from a data directory, using default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.bpe import BpeCodec
from kitledger.llm.corpus import assign_fold, read, read_documents, sanitize_text
from kitledger.llm.decontamination import flag_contaminated
from kitledger.llm.impact_search import quantize_embeddings, search_top_k
from kitledger.llm.jaccard_join import compute_similarity_classes
from kitledger.llm.language import train_language_model
from kitledger.llm.licenses import find_licenses
from kitledger.llm.sharding import assign_shards
from kitledger.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from kitledger.llm.toxicity import ToxicityModel, train_toxicity
from kitledger.scratch import new_scratch_path


def _is_toxicity_holdout() -> Column:
    return assign_fold(5).eqNullSafe(0)


def learn_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a fifth of the documents for evaluation."""
    labels = read(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    score = learn_toxicity(spark, data_dir).score().alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 over five-word shingles."""
    return compute_similarity_classes(read_documents(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top `k` neighbours by integer inner product for each vector whose id is divisible by `query_every`."""
    vectors = quantize_embeddings(read(spark, data_dir, "embeddings"))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % query_every == 0), k)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by an item from the `benchmark` table, and report how closely they match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip = BpeCodec(spark, tokenizer_file).round_trip(F.col("text"))
    encoded = read_documents(spark, data_dir).select("doc_id", round_trip.alias("trip"))
    return encoded.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_file_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, by default to a new scratch directory, and return a manifest of the rows read back."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer_file)
    return build_token_manifest(read_token_files(spark, output_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return find_licenses(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold(4).eqNullSafe(2)
    prediction = train_language_model(docs.filter(~is_holdout)).predict()
    predicted = docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40, record_overhead: int = 16
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(sanitize_text()).cast("bigint") + record_overhead).alias(
            "size"
        ),
        F.crc32(sanitize_text()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, shards).select(
        *[
            "row.doc_id",
            "row.size",
            "row.text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            "slot",
        ],
        F.lit(None).cast("int").alias("grown_shard"),
        "row.source",
    )
