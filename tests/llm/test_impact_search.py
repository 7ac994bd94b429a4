import math

import duckdb
import numpy as np
import pytest

from kitledger.llm.impact_search import ImpactIndex, quantize_embeddings, search_top_k
from kitledger.llm.queries import nearest_embeddings
from kitledger.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from tests.builders import make_df, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
RNG = np.random.default_rng(0)
VECTORS_BY_DISTRIBUTION = {
    "dense": RNG.normal(0, 8, (600, 32)),
    "sparse": RNG.exponential(40, (600, 200)) * (RNG.random((600, 200)) < 0.03),
    "tied": RNG.integers(-1, 2, (600, 3)),
    "huge": RNG.normal(0, 1e8, (600, 8)),
    "zero": np.zeros((600, 4)),
}


def brute_force_top_k(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_k = sorted(
            (-score, neighbor_id)
            for neighbor_id, score in enumerate(scores)
            if neighbor_id != query_id
        )[:k]
        results += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize("shape", VECTORS_BY_DISTRIBUTION)
def test_index_search_matches_brute_force_top_k(shape):
    vectors = VECTORS_BY_DISTRIBUTION[shape].astype(np.int64)
    query_ids = np.arange(0, 600, 7)
    actual = np.hstack(
        list(
            ImpactIndex(np.arange(600), vectors).search(
                query_ids, vectors[query_ids], 5
            )
        )
    )
    assert sorted(map(tuple, actual.T)) == sorted(
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force_top_k(vectors, query_ids, 5)
    )


def test_postings_are_impact_ordered_and_search_terminates_early():
    vectors = np.vstack(
        [RNG.integers(12, 16, (300, 8)), RNG.integers(1, 3, (1_200, 8))]
    )
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    impacts = [abs(impact) for tier in index.tiers for _, impact, _ in tier.segments]
    assert impacts == sorted(impacts, reverse=True)
    index.tiers[-1] = None
    (actual,) = index.search(np.array([0]), vectors[:1], 5)
    assert list(actual[1]) == [
        neighbor_id for _, _, neighbor_id, _ in brute_force_top_k(vectors, [0], 5)
    ]


def test_sharded_search_matches_brute_force_with_many_duplicate_vectors(spark):
    vectors = VECTORS_BY_DISTRIBUTION["dense"].astype(np.int64)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = search_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        20,
        shard_rows=150,
        block_rows=8,
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        vectors, range(0, 600, 20), 20
    )


def test_invalid_vectors_are_dropped_and_short_vectors_are_zero_padded(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
    ]
    rows += [(None, [9.0, 9.0]), (5, []), (6, [0.5]), (7, [0.5, 0.0, 3.0])]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<float>", rows
    ).selectExpr("*", "1 AS vector", "2 AS rank")
    vectors_df = quantize_embeddings(embeddings_df)
    assert collect_sorted(
        search_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 20)
    ) == [(0, 1, 6, 2048), (0, 2, 7, 2048), (0, 3, 5, 0)]
    assert (
        search_top_k(vectors_df.limit(0), vectors_df, 20).collect()
        == search_top_k(vectors_df, vectors_df.limit(0), 20).collect()
        == []
    )


def test_raises_when_scores_could_overflow():
    vectors = np.full((2, 2), 1 << 40)
    with pytest.raises(OverflowError):
        list(ImpactIndex(np.arange(2), vectors).search(np.arange(2), vectors, 1))


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert collect_sorted(nearest_embeddings(spark, sample_dir)) == sorted(expected)
