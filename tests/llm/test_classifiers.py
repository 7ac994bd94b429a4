"""Tests for character n-grams and the toxicity and language classifiers. Toxic words and languages are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kitledger.llm import char_ngrams, toxicity
from kitledger.llm.char_ngrams import CharNgrams
from kitledger.llm.corpus import assign_fold, read
from kitledger.llm.language import train_language_model
from kitledger.llm.queries import language_predictions, toxicity_scores
from kitledger.llm.toxicity import drop_toxic, train_toxicity
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ("zorgwit", "quaffhead")
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "lo", "mi", "nu"],
    "bb": ["ka", "lo", "sch", "ür"],
    "cc": ["да", "не", "ли"],
}


def test_ngram_counts_match_reference_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(char_ngrams, "RUN_LENGTH", 16)
    normalized_by_text = {
        "": " ",
        "Ab": " ab ",
        "éé, ÉÉ!!\n🎁 abc" * 9: " " + "éé éé 🎁 abc" * 9 + " ",
    }
    actual = [
        sorted(doc_counts)
        for _, matrix in CharNgrams(2, 4, bits=24).counts(
            pa.array(list(normalized_by_text))
        )
        for doc_counts in np.split(matrix.counts, matrix.offsets[1:-1])
    ]
    assert actual == [
        sorted(
            Counter(
                text[i : i + size]
                for size in (2, 3, 4)
                for i in range(len(text) - size + 1)
            ).values()
        )
        for text in normalized_by_text.values()
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(n, 30)} {TOXIC_WORDS[n % 2] if n % 5 == 0 else ''} {generate_text(n + 1000, 30)}"
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_single_toxic_word_flags_unseen_text_regardless_of_length(
    spark, toxicity_model
):
    texts = [
        generate_text(5000, 60),
        f"{generate_text(5001, 60)} ZORGWIT!",
        LONG,
        f"{LONG} quaffhead",
    ]
    assert collect_sorted(
        drop_toxic(documents(spark, texts), toxicity_model), "doc_id"
    ) == [(0,), (2,)]


def test_edge_case_rows_are_scored_and_pass_toxicity_filter_unchanged(
    spark, toxicity_model
):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted(drop_toxic(docs_df, toxicity_model)) == collect_sorted(
        docs_df
    )
    blank_scores = collect_sorted(
        docs_df.where("doc_id <= 3").select(toxicity_model.score())
    )
    assert (
        blank_scores
        == [(pytest.approx(1 / (1 + math.exp(-toxicity_model.intercept))),)] * 3
    )


def test_feature_value_is_smoothed_log_count_ratio(spark):
    examples_df = make_df(
        spark,
        "label int, text string",
        [(1, "ab")] * 10 + [(0, "ab")] * 3 + [(0, "cd")] * 27,
    )
    _, ratios = toxicity._log_count_ratios(examples_df, toxic_share=0.25, limit=10)
    assert list(ratios) == [pytest.approx(math.log((10.25 / 10) / (3.75 / 30)))]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0), (2, 0), (3, 0)], 0.25)],
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = documents(spark, ["one", "two", "three", None])
    model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        collect_sorted(docs_df.select(model.score())) == [(pytest.approx(score),)] * 4
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    scores = (
        toxicity_scores(spark, sample_dir)
        .join(read(spark, sample_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    held_out = scores[scores.held_out].dropna(subset="toxic")
    assert len(scores) == read(spark, sample_dir, "documents").count()
    assert scores.score.between(0, 1).all()
    assert (held_out.predicted != held_out.toxic).sum() <= 0.6 * held_out.toxic.sum()

    flipped_label = F.when(assign_fold(5) == 0, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read(spark, sample_dir, "labels").withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read(spark, sample_dir, "documents").repartition(11).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored = collect_sorted(toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    assert rescored == sorted(zip(scores.doc_id, scores.score, strict=True))


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        {"text": generate_text(n, 30, syllables), "lang": lang}
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(9)
    ]
    return train_language_model(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, {"lang": "no text"}, {"text": "no language"}],
        )
    )


def test_language_prediction_uses_full_text(spark, language_model):
    unseen_texts = [
        generate_text(99, 12, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    mixed_language_text = f"{generate_text(1, 30_000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 60_000, SYLLABLES_BY_LANGUAGE['cc'])}"
    docs_df = documents(spark, [*unseen_texts, mixed_language_text, "123 ?! 🎁", "語"])
    predictions = collect_sorted(
        docs_df.select("doc_id", language_model.predict().alias("it")),
        "doc_id",
        "it.lang",
        "it.score",
    )
    assert [lang for _, lang, _ in predictions] == ["aa", "bb", "cc", "cc", "und", "aa"]
    assert [score for *_, score in predictions] == pytest.approx([1, 1, 1, 1, 0, 1 / 3])


def test_language_model_handles_edge_case_rows_and_empty_training_data(spark):
    docs_df = make_edge_case_documents(spark)
    predictions_df = docs_df.select(
        "doc_id", train_language_model(docs_df).predict()["lang"]
    )
    assert collect_sorted(predictions_df) == [
        (row[0], "aa" if (row[1] or "").strip() else "und") for row in EDGE_CASE_ROWS
    ]
    empty_model = train_language_model(documents(spark, []))
    assert collect_sorted(docs_df.select(empty_model.predict()["lang"]).distinct()) == [
        ("und",)
    ]
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs_df, max_languages=0)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
        .first()[0]
        > 0.98
    )
