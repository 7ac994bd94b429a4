"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.llm import ragged
from kitledger.llm.char_ngrams import CharNgrams, SparseCounts, count_ngrams_by_label
from kitledger.llm.corpus import sanitize_text

NGRAMS = CharNgrams(shortest=2, longest=4, bits=18)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted `languages`, their log priors, and the broadcast matrix of log P(bucket | language)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `lang` and its posterior `score`; ties go to the first language.

        Returns ('und', 0) for a text that is null or has no letters, and for every text if the model is empty.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("lang string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                posteriors = np.concatenate(
                    [self._posteriors(counts) for _, counts in NGRAMS.counts(texts)]
                )
                has_letter = pc.match_substring_regex(texts, r"\p{L}")
                labels = pc.if_else(
                    has_letter,
                    pa.array(self.languages).take(posteriors.argmax(axis=1)),
                    UNDETERMINED,
                )
                yield pc.make_struct(
                    labels,
                    pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
                    field_names=["lang", "score"],
                )

        return predict_language(sanitize_text(text))

    def _posteriors(self, features: SparseCounts) -> np.ndarray:
        """Multiply the sparse counts by each language's log probabilities, add the log priors and apply softmax."""
        log_likelihoods = [
            ragged.reduce_rows(
                np.add,
                bucket_log_probs[features.buckets] * features.counts,
                features.offsets,
            )
            for bucket_log_probs in self.log_probabilities.value
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, *, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train on the n-gram counts of every non-null `text` that has a `lang`. Duplicate rows count each time.

    The matrix takes 1 MB per language, so a ValueError is raised before building it if `max_languages` is exceeded.
    """
    examples = (
        docs.select("lang", "text")
        .dropna()
        .select(F.col("lang").alias("label"), sanitize_text().alias("text"))
    )
    num_languages = docs.select("lang").dropna().distinct().count()
    if num_languages > max_languages:
        raise ValueError(
            f"The documents name {num_languages} languages, but max_languages is {max_languages}."
        )

    table = count_ngrams_by_label(examples, NGRAMS).toArrow()
    languages = table["label"].unique().sort()
    totals = np.zeros((len(languages), NGRAMS.buckets + 1))
    totals[
        pc.index_in(table["label"], languages).to_numpy(),
        table["bucket"].to_numpy() + 1,
    ] = table["count"]
    doc_counts = totals[:, 0]
    ngram_counts = totals[:, 1:]

    # Ignore n-grams unseen in training: they carry no signal, and smoothing alone would bias them toward the
    # language with the least data.
    is_seen = ngram_counts.any(axis=0)
    smoothed_counts = ngram_counts[:, is_seen] + smoothing
    log_probs = np.zeros(ngram_counts.shape, np.float32)
    log_probs[:, is_seen] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(log_probs)
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        broadcast_log_probs,
    )
