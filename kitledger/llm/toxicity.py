"""Toxicity scoring with a linear classifier over character n-grams.

Each n-gram in a text is a logistic regression feature whose value is its naive Bayes log-count ratio
(Wang and Manning, "Baselines and Bigrams"). Features are based on presence rather than frequency, so an insult has
the same weight in a long text as in a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kitledger.llm import ragged
from kitledger.llm.char_ngrams import CharNgrams, count_ngrams_by_label
from kitledger.llm.corpus import broadcast_if_small, sanitize_text
from kitledger.llm.words import shingle_sets
from kitledger.scratch import working_copy

NGRAMS = CharNgrams(shortest=4, longest=6, bits=22)
# Critical value of the G-test at p = 0.01.
SIGNIFICANCE_THRESHOLD = 6.63
VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted n-gram `buckets`. Each log-odds weight is a coefficient times its log-count ratio."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored on the intercept alone."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, features, offsets in _extract_features(texts, self.buckets):
                    log_odds = self.intercept + ragged.reduce_rows(
                        np.add, self.weights[features], offsets
                    )
                    yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return toxicity(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    max_features: int = 20_000,
    regularization: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on the documents that appear in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash, which bounds both the broadcast join that fetches their
    texts and the cost of fitting. The model keeps up to `max_features` n-grams that are most significantly
    overrepresented in toxic texts. Training is deterministic for a given set of examples.

    Null ids and null labels are ignored, an id with conflicting labels is toxic, and duplicate texts count once.
    If no feature separates the classes, the model predicts the toxic share of the examples, or 0 if there are none.
    """
    with working_copy(_sample_labelled_texts(docs, labels, max_examples)) as sample:
        examples = _deduplicate_by_family(sample)
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        toxic_share = num_toxic / max(num_examples, 1)
        if toxic_share in (0, 1):
            return _constant_model(toxic_share)
        buckets, ratios = _log_count_ratios(examples, toxic_share, max_features)
        if not len(buckets):
            return _constant_model(toxic_share)
        with working_copy(_build_feature_lists(examples, buckets)) as feature_lists:
            # Floating-point sums are order-dependent, so fix the row order to make the fit deterministic.
            vectors = _build_scaled_vectors(
                feature_lists.coalesce(1).sortWithinPartitions("label", "family"),
                ratios,
            )
            lr_model = LogisticRegression(
                regParam=regularization / num_examples, standardization=False, tol=1e-4
            ).fit(vectors)
    return ToxicityModel(
        buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving duplicates and all columns."""
    return docs.where(model.score() < threshold)


def _constant_model(score: float) -> ToxicityModel:
    with np.errstate(divide="ignore"):
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), float(np.log(score) - np.log(1 - score))
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their `label`, a MinHash key for grouping near-duplicates (`family`), and a unique `rank`."""

    @F.arrow_udf("bigint")
    def min_shingle_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in ragged.iter_slices(texts):
                yield pa.array(
                    ragged.reduce_rows(np.minimum, *shingle_sets(texts[rows], 5)).view(
                        np.int64
                    )
                )

    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_family = labelled.select(
        "label", "text", min_shingle_hash("text").alias("family")
    )
    return with_family.withColumn(
        "rank", F.struct(F.xxhash64("text"), F.monotonically_increasing_id())
    )


def _deduplicate_by_family(sample: DataFrame) -> DataFrame:
    """Keep one text per label and family so that near-duplicates do not bias the model. Only ranks are shuffled."""
    min_ranks = (
        sample.groupBy("label", "family")
        .agg(F.min("rank").alias("rank"))
        .select("rank")
    )
    return sample.join(broadcast_if_small(min_ranks), "rank", "left_semi").drop("rank")


def _log_count_ratios(
    examples: DataFrame, toxic_share: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets most associated with toxicity and return them sorted, with their log-count ratios.

    The ratios are smoothed with one pseudo-example split according to the class prior.
    """
    counts = count_ngrams_by_label(examples, NGRAMS, once_per_text=True).where(
        F.col("bucket") >= 0
    )
    per_bucket = counts.groupBy("bucket").agg(
        F.sum(F.col("count") * F.col("label")).alias("toxic"),
        F.sum(F.col("count") * (1 - F.col("label"))).alias("clean"),
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, prior: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / ((toxic + clean) * prior))
        )

    scored = per_bucket.select(
        "bucket",
        F.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1)).alias(
            "ratio"
        ),
        (g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)).alias(
            "significance"
        ),
    )
    significant = scored.where(
        (F.col("ratio") > 0) & (F.col("significance") >= SIGNIFICANCE_THRESHOLD)
    )
    top_features = (
        significant.orderBy(F.desc("significance"), "bucket")
        .limit(limit)
        .toArrow()
        .sort_by("bucket")
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, indices into `buckets`, row offsets) for the features present in each text."""
    is_feature = np.zeros(NGRAMS.buckets, bool)
    is_feature[buckets] = True
    for rows, counts in NGRAMS.counts(texts):
        hits = np.flatnonzero(is_feature[counts.buckets])
        yield rows, np.searchsorted(buckets, counts.buckets[hits]), np.searchsorted(
            hits, counts.offsets
        )


def _build_feature_lists(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Return each example's `label`, `family` and active feature indices (`present`)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, features, offsets in _extract_features(batch["text"], buckets):
                feature_indices = ragged.pack(features.astype(np.int32), offsets)
                yield batch[rows].select(["label", "family"]).append_column(
                    "present", feature_indices
                )

    return examples.mapInArrow(
        featurize, "label int, family bigint, present array<int>"
    )


def _build_scaled_vectors(feature_lists: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Return each example's `label` and a sparse `features` vector of its active features' log-count ratios."""
    vector_fields = list(to_arrow_type(VectorUDT()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for full_batch in batches
            for chunk in pa.table(full_batch).to_batches(VECTOR_BATCH_SIZE)
        ):
            features, offsets = ragged.unpack(batch["present"])
            sparse_tag = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), len(ratios), np.int32)
            arrays = [
                pa.array(sparse_tag),
                pa.array(size),
                batch["present"],
                ragged.pack(ratios[features], offsets),
            ]
            typed_arrays = [
                array.cast(field.type)
                for array, field in zip(arrays, vector_fields, strict=True)
            ]
            vectors = pa.StructArray.from_arrays(typed_arrays, fields=vector_fields)
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return feature_lists.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
