"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for generating set-similarity candidates.

Each tree labels a set with a sequence of MinHash symbols. Sorting a tree's leaves by label gives an implicit prefix
trie, where every node is a contiguous run of leaves. Two sets with Jaccard similarity s share a node at depth d in
at least one tree with probability 1 - (1 - s^d)^trees.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.llm import ragged
from kitledger.operators.skew import salted_join
from kitledger.scratch import working_copy

MAX_DEPTH = 12
SYMBOL_BYTES = 2


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for a forest that finds pairs at similarity `threshold` with probability `target_recall`."""

    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.safe_partners(1) < 1:
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.target_recall} at {self.threshold}."
            )

    def safe_partners(self, depth: int) -> float:
        """Return how many neighbours at the threshold can all be found at `depth` with probability `target_recall`."""
        miss_rate = (1 - self.threshold**depth) ** self.trees
        return (1 - self.target_recall) / miss_rate if miss_rate else np.inf

    @property
    def depth(self) -> int:
        """The label length: the longest prefix that meets the target recall for a single neighbour."""
        return max(
            depth for depth in range(1, MAX_DEPTH + 1) if self.safe_partners(depth) >= 1
        )

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the concatenated labels of each set of 64-bit hashes. A label is a tree index plus `depth` symbols."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 64, (self.trees, self.depth), np.uint64
            )
            | 1
        )
        labels = np.empty((len(offsets) - 1, self.trees, self.depth + 1), np.uint16)
        labels[:, :, 0] = np.arange(self.trees)
        permuted = np.empty_like(elements)
        for (tree, level), multiplier in np.ndenumerate(multipliers):
            min_hashes = ragged.reduce_rows(
                np.minimum, np.multiply(elements, multiplier, out=permuted), offsets
            )
            labels[:, tree, level + 1] = min_hashes >> 28
        return ragged.rows_as_bytes(labels.reshape(len(labels), -1))


@contextmanager
def shared_nodes(sets: DataFrame, forest: ForestConfig) -> Iterator[DataFrame]:
    """Map (`key`, `signature`) rows to one (`key`, `node`, `members`, `anchor`) row per trie node that a set shares.

    `anchor` is the node's minimum key. All sets start at the leaf level. Larger nodes have more pairs that could be
    missed, so their members move up to shorter prefixes, in all trees at once, until the probability of missing
    any neighbour is within the recall target. Sets in sparse regions stop at the leaf level.
    """
    with ExitStack() as stack:
        pending_sets, results = sets, []
        for depth in range(forest.depth, 0, -1):
            nodes = stack.enter_context(
                _find_nodes_at_depth(_build_sorted_leaves(pending_sets, forest), depth)
            )
            is_oversized = F.col("members") - 1 > forest.safe_partners(depth)
            sets_to_retry = sets.join(
                nodes.filter(is_oversized).select("key").distinct(), "key", "left_semi"
            )
            pending_sets = stack.enter_context(
                working_copy(sets_to_retry.select(*sets.columns))
            )
            if depth == 1 or pending_sets.isEmpty():
                results.append(nodes)
                break
            results.append(nodes.filter(~is_oversized))
        yield reduce(DataFrame.unionByName, results)


def _build_sorted_leaves(sets: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return the leaves (`key`, `label`) of all trees, sorted by label. A large node can span many partitions."""
    width = SYMBOL_BYTES * (forest.depth + 1)
    per_tree = sets.select(
        "key",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"),
    )
    leaves = per_tree.select(
        "key", F.substring("signature", F.col("tree") * width + 1, width).alias("label")
    )
    return leaves.repartitionByRange("label", "key").sortWithinPartitions("label")


@contextmanager
def _find_nodes_at_depth(leaves: DataFrame, depth: int) -> Iterator[DataFrame]:
    """Yield the leaves that share a node at `depth`, with the `node`, its size (`members`) and its `anchor`.

    Nodes are detected as runs in the sorted leaves. Only the first and last run of a batch can continue in another
    batch, so only those are aggregated afterwards.
    """

    def summarize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            starts = ragged.find_run_starts(nodes)
            lengths = np.diff(starts, append=len(batch))
            sizes = np.repeat(lengths, lengths)
            anchors = np.repeat(
                np.minimum.reduceat(batch["key"].to_numpy(), starts), lengths
            )
            is_boundary = (nodes == nodes[0]) | (nodes == nodes[-1])
            columns = {
                "key": batch["key"],
                "node": nodes,
                "members": sizes,
                "anchor": anchors,
                "is_cut": is_boundary,
            }
            yield pa.record_batch(columns).filter(is_boundary | (sizes > 1))

    prefix = F.substring("label", 1, SYMBOL_BYTES * (depth + 1))
    schema = "key bigint, node bigint, members bigint, anchor bigint, is_cut boolean"
    with working_copy(
        leaves.select("key", F.xxhash64(prefix).alias("node")).mapInArrow(
            summarize_runs, schema
        )
    ) as runs:
        boundary_rows = runs.filter("is_cut").select("key", "node")
        node_stats = boundary_rows.groupBy("node").agg(
            F.count("*").alias("members"), F.min("key").alias("anchor")
        )
        shared_stats = node_stats.filter(F.col("members") > 1)
        with working_copy(
            salted_join(boundary_rows, shared_stats, "node", "inner", spread_by=["key"])
        ) as merged:
            yield runs.filter(~F.col("is_cut")).drop("is_cut").unionByName(merged)
