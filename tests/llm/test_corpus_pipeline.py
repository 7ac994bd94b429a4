"""End-to-end tests for the corpus pipeline. The toxic word and the credential are synthetic."""

import corpus_pipeline
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    load_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
)


def make_corpus_dir(data_dir, docs_df, labels=(), benchmark_items=()) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(docs_df.sparkSession, "doc_id bigint, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df(
        docs_df.sparkSession, "item_id bigint, text string", benchmark_items
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_all_stages_and_keeps_clean_and_edge_case_rows(spark, tmp_path):
    benchmark_item = generate_text(7_000, 30)
    clean_texts = {n: generate_text(n, 100) for n in range(100, 300)}
    toxic_texts = {n: f"{generate_text(n, 100)} zorgwit" for n in range(300, 340)}
    duplicates_and_leaks = {
        400: clean_texts[100],
        401: edited(clean_texts[101], 1, 1),
        402: f"{generate_text(402, 80)} {benchmark_item}",
    }
    texts = (
        clean_texts
        | toxic_texts
        | duplicates_and_leaks
        | {403: "log in with password=MadeUp4Tests now"}
    )
    docs_df = make_edge_case_documents(
        spark, [(n, text, "aa", "web", len(text)) for n, text in texts.items()]
    )
    labels = [(n, int(n in toxic_texts)) for n in range(110, 330)]

    result_df = corpus_pipeline.run(
        spark, make_corpus_dir(tmp_path, docs_df, labels, [(1, benchmark_item)])
    )

    expected_docs = {row[:2] for row in EDGE_CASE_ROWS if row[0]} | {
        *clean_texts.items(),
        (403, "log in with password=[REDACTED] now"),
    }
    reference_tokenizer = load_reference_tokenizer()
    assert collect_sorted(result_df, "doc_id", "token_ids", "lossless") == sorted(
        (doc_id, reference_tokenizer.encode(text or "").ids, True)
        for doc_id, text in expected_docs
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, make_corpus_dir(tmp_path, documents(spark, []))
        ).collect()
        == []
    )
