import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitledger.llm.alignment import GAP, MATCH, MISMATCH, align
from kitledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    LONG,
    PLAIN,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=12)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (
                MATCH if passage_word == item_word else MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    pairs=st.lists(
        st.tuples(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY), min_size=1, max_size=8
    )
)
def test_alignment_scores_and_spans_match_smith_waterman_reference(pairs):
    items, passages = (
        pa.array(sequences, pa.list_(pa.int64()))
        for sequences in zip(*pairs, strict=True)
    )
    for (item, passage), (score, start, end) in zip(
        pairs, align(items, passages), strict=True
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_detects_edited_copies_and_ignores_incidental_overlap(spark):
    item = generate_text(1, 40)
    long_item_words = generate_text(2, 900).split()
    words = item.split()
    passages = [
        item.upper().replace(" ", ",\n"),
        " ".join("changed" if pos % 5 == 3 else word for pos, word in enumerate(words)),
        " ".join([*words[:10], "and", "so", "on", *words[10:25], *words[28:]]),
        " ".join(long_item_words[620:660]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
        " ".join(
            f"{' '.join(words[pos : pos + 4])} {generate_text(pos + 50, 30)}"
            for pos in range(0, 40, 4)
        ),
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(n + 10, 100)} {text} {generate_text(n + 30, 50)}"
            for n, text in enumerate(passages)
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        make_df(spark, BENCHMARK_SCHEMA, [(7, item), (8, " ".join(long_item_words))]),
    )
    assert collect_sorted(leaks_df) == [
        (0, 7, 1.0, 100, 140),
        (1, 7, (2 * 32 - 8) / 80, 100, 140),
        (2, 7, (2 * 37 - 6) / 80, 100, 140),
        (3, 8, 40 / 256, 100, 140),
    ]


def test_drops_frequently_leaked_items_despite_shared_boilerplate(spark, as_if_large):
    items = [
        f"which of the following is true {generate_text(n, 30)}" for n in range(40)
    ]
    identical_edits = [
        f"{generate_text(n + 100, 20)} {edited(items[0], 1, 6)}" for n in range(60)
    ]
    distinct_edits = [
        f"{edited(items[1], n, 5)} {generate_text(n + 200, 20)}" for n in range(60)
    ]
    clean_texts = [
        f"which of the following is true {generate_text(n + 300, 30)}"
        for n in range(60)
    ]
    result_df = drop_contaminated(
        documents(spark, clean_texts + identical_edits + distinct_edits),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert collect_sorted(result_df, "doc_id") == [(n,) for n in range(60)]


def test_detects_excerpt_in_thousands_of_distinct_edited_copies(spark):
    # The benchmark item and its edited copies are synthetic.
    long_item = generate_text(2, 900)
    excerpt = " ".join(long_item.split()[620:660])
    docs_df = documents(
        spark,
        [excerpt, *(edited(excerpt, n, 1) for n in range(2000)), generate_text(3, 40)],
    )
    leaks = collect_sorted(
        find_leaks(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(8, long_item)]))
    )
    assert len(leaks) == 2001
    assert [doc_id for doc_id, *_ in leaks] == list(range(2001))
    assert leaks[0] == (0, 8, 40 / 256, 0, 40)


@pytest.mark.parametrize(
    "replaced",
    [range(4, 59, 5), range(3, 59, 3)],
    ids=["runs of four", "one run of three"],
)
def test_detects_copies_when_all_unedited_ngrams_are_frequent(
    spark, as_if_large, replaced
):
    # Synthetic data: each copy substitutes its own unique word at the same positions.
    long_item = generate_text(2, 900)
    words = long_item.split()[620:679]
    copies = [
        " ".join(
            f"own{n}" if pos in replaced else word for pos, word in enumerate(words)
        )
        for n in range(100)
    ]
    docs_df = documents(
        spark, [f"own{n} {copy} own{n}" for n, copy in enumerate(copies)]
    )
    leaks = collect_sorted(
        find_leaks(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(8, long_item)])),
        "doc_id",
        "similarity",
    )
    expected_score = MATCH * (len(words) - len(replaced)) + MISMATCH * len(replaced)
    assert len(leaks) == 100
    assert leaks == [(n, expected_score / (MATCH * 256)) for n in range(100)]


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    items = [
        (1, PLAIN),
        (1, PLAIN),
        (None, " ".join(LONG.split()[-20:])),
        (2, None),
        (3, ""),
        (4, "ka"),
    ]
    docs_df = make_edge_case_documents(spark)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    leak_counts = collect_sorted(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items"
    )
    assert leak_counts == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, 1),
        (5, 1),
        (None, 1),
    ]
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == [
        row for row in collect_sorted(docs_df) if row[1] not in (PLAIN, LONG)
    ]


@pytest.mark.parametrize(("texts", "items"), [([PLAIN], []), ([], [(1, PLAIN)])])
def test_empty_corpus_or_benchmark_flags_no_contamination(spark, texts, items):
    flagged_df = flag_contaminated(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_sorted(flagged_df, "contaminated") == [(False,)] * len(texts)
