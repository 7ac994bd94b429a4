from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitledger.llm import jaccard_join, ragged
from kitledger.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    compute_similarity_classes,
)
from kitledger.llm.lsh_forest import ForestConfig, shared_nodes
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    LONG,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def brute_force_similar_pairs(texts: list[str]) -> dict[tuple[int, int], float]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_classes_and_link_counts_match_brute_force_when_cluster_spans_many_blocks(
    spark, as_if_large
):
    original = generate_text(0, 150)
    chain = [generate_text(1, 150)]
    for step in range(25):
        chain.append(edited(chain[-1], step, 2))
    variants = [edited(original, seed, seed % 4) for seed in range(120)]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    texts = [
        *chain[::2],
        *variants,
        *boilerplate,
        *chain[1::2],
        "Two  words",
        "two\nWORDS",
        "two words more",
    ]

    similar_pairs, class_ids = brute_force_similar_pairs(texts), list(range(len(texts)))
    for pair in similar_pairs:
        min_class_id, max_class_id = sorted(class_ids[doc_id] for doc_id in pair)
        class_ids = [
            min_class_id if class_id == max_class_id else class_id
            for class_id in class_ids
        ]
    expected = [
        (doc_id, class_ids[doc_id], sum(doc_id in pair for pair in similar_pairs))
        for doc_id in range(len(texts))
    ]
    assert (
        collect_sorted(
            compute_similarity_classes(
                documents(spark, texts), JoinSettings(block_sets=16)
            )
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(
    core=st.sets(st.integers(0, 30)),
    edits=st.lists(st.sets(st.integers(0, 30)), min_size=1, max_size=8),
)
def test_delta_encoded_overlaps_match_full_set_intersections(core, edits):
    full_sets = [core ^ delta for delta in edits]
    elements = np.array(
        [element for full_set in full_sets for element in full_set], np.uint64
    )
    encoded_sets = jaccard_join._DeltaEncodedSets(
        elements,
        ragged.offsets_from_lengths(
            np.array([len(full_set) for full_set in full_sets])
        ),
    )
    for row, full_set in enumerate(full_sets):
        assert list(encoded_sets.overlaps(row, np.arange(len(full_sets)))) == [
            len(full_set & other) for other in full_sets
        ]


def test_similar_pairs_use_inclusive_threshold_and_collapse_exact_duplicates(spark):
    words = generate_text(3, 104).split()
    texts = [" ".join(words[:length]) for length in (104, 84, 83, 104)]
    assert collect_sorted(find_similar_pairs(documents(spark, texts))) == [
        (0, 1, 0.8),
        (1, 2, 79 / 80),
    ]


def test_edge_case_rows_are_assigned_classes_and_deduplicated(spark):
    docs_df = make_edge_case_documents(
        spark, [(9, edited(LONG, 1, 500), "aa", "web", 1), (10, "", None, None, None)]
    )
    assert collect_sorted(compute_similarity_classes(docs_df)) == [
        *[(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1)],
        *[(5, 5, 0), (5, 5, 2), (5, 5, 2), (9, 4, 1), (10, 10, 0), (None, 5, 2)],
    ]
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        docs_df.filter("doc_id <> 9").distinct()
    )


def test_empty_input_returns_no_classes(spark):
    assert compute_similarity_classes(documents(spark, [])).collect() == []


def test_minhash_collision_rate_approximates_jaccard_similarity():
    config = ForestConfig(trees=400)
    elements = np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64)
    signatures = config.signatures(
        np.concatenate([elements[:900], elements[100:]]), np.array([0, 900, 1800])
    )
    first, second = (
        ragged.unpack_bytes(signatures)[0]
        .view(np.uint16)
        .reshape(2, config.trees, -1)[:, :, 1:]
    )
    assert (first == second).mean() == pytest.approx(0.8, abs=0.02)


def test_only_sets_in_large_buckets_descend_to_shorter_prefixes(spark):
    config = ForestConfig()

    def make_signature(prefix_symbol: int, last_symbol: int) -> bytes:
        symbols = [prefix_symbol] * (config.depth - 1) + [last_symbol]
        return np.array(
            [[tree, *symbols] for tree in range(config.trees)], np.uint16
        ).tobytes()

    large_bucket_rows = [(key, make_signature(1, key % 2)) for key in range(20)]
    small_bucket_rows = [(key, make_signature(2, key % 2)) for key in range(20, 24)]
    signatures_df = make_df(
        spark,
        "key bigint, signature binary",
        [*large_bucket_rows, *small_bucket_rows, (24, make_signature(3, 0))],
    )
    with shared_nodes(signatures_df, config) as nodes_df:
        anchors = collect_sorted(nodes_df.select("key", "anchor").distinct())
    assert anchors == [
        *((key, 0) for key in range(20)),
        (20, 20),
        (21, 21),
        (22, 20),
        (23, 21),
    ]


def test_forest_config_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        ForestConfig(trees=2)
