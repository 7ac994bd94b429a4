"""Exact top-k inner product search, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
and runs one block of queries against it; Spark then merges each query's top-k results across shards.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitledger.llm import ragged
from kitledger.operators.skew import repartition_across_tasks

IMPACT_LEVELS = 15
# Queries scan the postings in batches of this size, so that each posting updates a whole row of accumulators.
QUERY_BATCH_SIZE = 64
# Early termination is checked each time another such fraction of the postings has been read.
POSTINGS_FRACTION_PER_TIER = 0.2


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize (`vec_id`, `embedding`) to (`vec_id`, `vector`), mapping each component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.isnotnull("vec_id") & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return up to `k` highest inner products per query as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs have integer (`vec_id`, `vector`) columns. A query never matches its own id, and ties go to the
    smaller id. Duplicate ids keep the lexicographically smallest vector, rows containing a null are dropped, and
    shorter vectors are zero-padded. The job fails if the vector norms are large enough to overflow a 64-bit score.
    """
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(shard) and len(block):
            index = ImpactIndex(
                shard["vec_id"].to_numpy(),
                ragged.to_padded_matrix(shard["vector"].combine_chunks()),
            )
            query_matrix = ragged.to_padded_matrix(
                block["vector"].combine_chunks(), min_width=index.dimensions
            )
            results.extend(
                index.search(
                    block["vec_id"].to_numpy(), query_matrix[:, : index.dimensions], k
                )
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    tile_cols = ["shard", "block"]
    tiled_vectors = _deduplicate_vectors(vectors).select(
        "*",
        hash_bucket(num_shards).alias("shard"),
        explode_buckets(num_blocks).alias("block"),
    )
    tiled_queries = _deduplicate_vectors(queries).select(
        "*",
        explode_buckets(num_shards).alias("shard"),
        hash_bucket(num_blocks).alias("block"),
    )
    tiles = (
        repartition_across_tasks(tiled_vectors, *tile_cols)
        .groupBy(*tile_cols)
        .cogroup(
            repartition_across_tasks(tiled_queries, *tile_cols).groupBy(*tile_cols)
        )
    )
    shard_results = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
    )
    min_vector = F.min(F.col("vector").cast("array<bigint>"))
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        min_vector.alias("vector")
    )


class Tier(NamedTuple):
    """The posting segments (dimension, signed impact, rows) read between two early termination checks.

    Also holds the residual vector norms and the number of postings remaining after those segments.
    """

    segments: list[tuple[int, int, np.ndarray]]
    unread_norms: np.ndarray
    unread_postings: int


class ImpactIndex:
    """Inverted index of one shard, segmented by dimension and quantized impact, in descending order of impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.dimensions = vectors.shape[1]
        residuals = vectors.astype(np.float64)
        self.longest = np.linalg.norm(residuals, axis=1).max()
        self.step = max(np.ceil(np.abs(residuals).max() / IMPACT_LEVELS), 1.0)
        impacts = np.rint(residuals / self.step).astype(np.int8)
        rows, dimensions = np.nonzero(impacts)
        impacts = impacts[rows, dimensions]
        segment_keys = (
            -np.abs(impacts).astype(np.int64) * self.dimensions + dimensions
        ) * 2 + (impacts < 0)
        order = np.argsort(segment_keys, kind="stable")
        starts = ragged.find_run_starts(segment_keys[order])

        self.tiers, segments, tier_start = [], [], 0
        for start, stop in zip(starts, np.append(starts, len(order))[1:], strict=True):
            dimension = dimensions[order[start]]
            impact = int(impacts[order[start]])
            postings = rows[order[start:stop]]
            if start - tier_start >= POSTINGS_FRACTION_PER_TIER * len(order):
                self.tiers.append(
                    Tier(
                        segments, np.linalg.norm(residuals, axis=1), len(order) - start
                    )
                )
                segments, tier_start = [], start
            segments.append((dimension, impact, postings))
            residuals[postings, dimension] -= impact * self.step
        self.tiers.append(Tier(segments, np.linalg.norm(residuals, axis=1), 0))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` in this shard as an array of three rows: query id, vector id and score."""
        if np.linalg.norm(queries, axis=1).max() * self.longest >= 2.0**62:
            raise OverflowError(
                "Inner products of these vectors may not fit 64 bits; scale them down."
            )
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            yield from self._search_together(query_ids[batch], queries[batch], k)

    def _search_together(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Search a batch of queries, stopping each one once rescoring its candidates is cheaper than scanning on."""
        fits_32_bits = (
            np.abs(queries, dtype=np.float64).sum(axis=1).max() * IMPACT_LEVELS
            < 2.0**31
        )
        accumulators = np.zeros(
            (len(self.ids), len(queries)), np.int32 if fits_32_bits else np.float64
        )
        for tier in self.tiers:
            weights = np.ascontiguousarray(queries.T, accumulators.dtype)
            for dimension, impact, rows in tier.segments:
                accumulators[rows] += impact * weights[dimension]
            active_indices = []
            for i, (query_id, query, partial_scores) in enumerate(
                zip(query_ids, queries, accumulators.T, strict=True)
            ):
                candidates = self._possible_members(
                    query_id, query, partial_scores * self.step, tier.unread_norms, k
                )
                if 0 < tier.unread_postings < 2 * len(candidates) * self.dimensions:
                    active_indices.append(i)
                else:
                    yield self._rescore(query_id, query, candidates, k)
            if not active_indices:
                return
            query_ids = query_ids[active_indices]
            queries = queries[active_indices]
            accumulators = accumulators.take(active_indices, axis=1)

    def _possible_members(
        self,
        query_id: int,
        query: np.ndarray,
        partial_scores: np.ndarray,
        residual_norms: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the indices of the rows that can still be in the top `k`.

        The exact scores of the current top `k` give a lower bound on the k-th best score. By Cauchy-Schwarz, unread
        postings and quantization error add at most the query norm times the residual norm to a partial score.
        """
        is_eligible = self.ids != query_id
        if is_eligible.sum() <= k:
            return np.flatnonzero(is_eligible)
        partial_scores[~is_eligible] = -np.inf
        lower_bound = (
            self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
        ).min()
        tolerance = 1e-9 * self.longest
        return np.flatnonzero(
            partial_scores + np.linalg.norm(query) * (residual_norms + tolerance)
            >= lower_bound
        )

    def _rescore(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        ids = self.ids[rows]
        scores = self.vectors[rows] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
