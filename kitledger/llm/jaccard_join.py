"""Similarity self-join that links documents whose word shingle sets have a high Jaccard similarity.

Texts are lowercased and split on whitespace. A text shorter than a shingle yields a single shingle; a null or blank
text yields none and matches nothing. Every row is treated as a document, even if its `doc_id` is null or duplicated.

Identical shingle sets are deduplicated first. An LSH forest then generates candidate pairs among the distinct
sets, and each pair is verified against the full sets. Candidate pairs are never materialized as rows: sets that are
close in the forest are grouped into blocks of bounded size, and each task verifies one pair of blocks (a tile).
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kitledger.llm import ragged
from kitledger.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    get_candidate_texts,
)
from kitledger.llm.lsh_forest import ForestConfig, shared_nodes
from kitledger.llm.words import shingle_sets
from kitledger.operators.graphs import connected_components
from kitledger.operators.keys import first_per_key, join_null_safe
from kitledger.operators.skew import repartition_across_tasks, salted_join
from kitledger.scratch import materialize, working_copy

# Replaces a null doc_id and sorts last, so such a row becomes its class leader only if no other row can.
NULL_ID_SENTINEL = (1 << 63) - 1
# The blocks that share a trie node are collected into lists of roughly this size at most.
BLOCKS_PER_LIST = 10_000
MEMBER_SCHEMA = "struct<doc_id: bigint, key: bigint>"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    `forest` holds the similarity threshold. `block_sets` and `block_shingles` are approximate limits per block.
    """

    shingle_words: int = 5
    forest: ForestConfig = ForestConfig()
    block_sets: int = 512
    block_shingles: int = 500_000


def compute_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row (`doc_id`, `class_id`, `n_links`) per row of `docs`.

    `n_links` counts the other rows that meet the similarity threshold with this one, including exact duplicates.
    A class is a connected component of the similarity graph, identified by its smallest `doc_id`.
    """
    return _classify_rows(docs, settings).select(
        _member_doc_id("member").alias("doc_id"),
        _member_doc_id("leader").alias("class_id"),
        "n_links",
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return similar pairs (`doc_id`, `other_id`, `jaccard`) of distinct shingle sets.

    Each set is identified by its smallest `doc_id`.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile, left, right, similarity = _verify_tile(tile, settings)
        return pa.table(
            {
                "low": tile["member"].take(left),
                "high": tile["member"].take(right),
                "jaccard": similarity,
            }
        )

    with (
        _deduplicate_shingle_sets(docs, settings) as (_, sets),
        _group_into_tiles(docs, sets, settings) as tiles,
    ):
        pairs = materialize(
            tiles.applyInArrow(
                find_tile_pairs,
                f"low {MEMBER_SCHEMA}, high {MEMBER_SCHEMA}, jaccard double",
            )
        )
    return pairs.select(
        _member_doc_id("low").alias("doc_id"),
        _member_doc_id("high").alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one full row per class, the one with the smallest `doc_id`. Null and blank texts are kept once per id."""
    member_counts = _classify_rows(docs, settings).groupBy("member", "leader").count()
    is_leader = F.col("member") == F.col("leader")
    duplicates = materialize(
        member_counts.filter(~is_leader | (F.col("count") > 1)).select(
            "member.*", is_leader.alias("leads")
        )
    )

    join_keys = ["doc_id", "key"]
    keyed_rows = docs.select(
        _member_struct(row_key()).alias("member"), F.struct("*").alias("row")
    ).select("member.*", "row")
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicates), join_keys, "left_anti"
    )
    duplicated_leaders = duplicates.filter("leads")
    if not duplicated_leaders.isEmpty():
        leader_rows = keyed_rows.join(
            broadcast_if_small(duplicated_leaders), join_keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(leader_rows, join_keys, [F.to_json("row")])
        )
    return deduplicated.select("row.*")


def _member_struct(key: Column) -> Column:
    """Build a struct that identifies a row and sorts by `doc_id`."""
    return F.struct(
        F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"), key.alias("key")
    )


def _member_doc_id(member_col: str) -> Column:
    return F.nullif(F.col(f"{member_col}.doc_id"), F.lit(NULL_ID_SENTINEL))


def _classify_rows(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's `member` struct, the `leader` (smallest member) of its class and its `n_links`."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile, left, right, _ = _verify_tile(tile, settings)
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = tile["member"].take(_label_connected_components(len(tile), left, right))
        return pa.table(
            {"high": tile["member"], "low": roots, "links": link_counts}
        ).filter(link_counts > 0)

    with (
        _deduplicate_shingle_sets(docs, settings) as (rows, sets),
        _group_into_tiles(docs, sets, settings) as tiles,
    ):
        with working_copy(
            tiles.applyInArrow(
                summarize_tile,
                f"high {MEMBER_SCHEMA}, low {MEMBER_SCHEMA}, links bigint",
            )
        ) as edges:
            degrees = edges.groupBy("high").agg(F.sum("links").alias("links"))
            components = connected_components(
                edges.filter(F.col("high") != F.col("low")).select("high", "low")
            )
            labeled_sets = (
                sets.select("fingerprint", "copies", F.col("member").alias("high"))
                .join(degrees, "high", "left")
                .join(components, "high", "left")
            )
            return materialize(
                salted_join(
                    rows, labeled_sets, "fingerprint", "left", spread_by=["member"]
                ).select(
                    "member",
                    F.coalesce("low", "high", "member").alias("leader"),
                    (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                        "n_links"
                    ),
                )
            )


@contextmanager
def _deduplicate_shingle_sets(
    docs: DataFrame, settings: JoinSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a DataFrame of each row's `member` and set `fingerprint`, and a DataFrame of the distinct sets.

    Each distinct set has its smallest `member`, its number of `copies` and its `signature`.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in ragged.iter_slices(batch["text"], 1 << 20):
                shingles, offsets = shingle_sets(
                    batch["text"][text_slice], settings.shingle_words
                )
                yield pa.record_batch(
                    {
                        "member": batch["member"][text_slice],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(hashes)
                            for hashes in np.split(shingles, offsets[1:-1])
                        ],
                        "size": np.diff(offsets),
                        "signature": settings.forest.signatures(shingles, offsets),
                    }
                )

    texts = select_keyed_texts(docs).select(
        _member_struct(F.col("key")).cast(MEMBER_SCHEMA).alias("member"), "text"
    )
    schema = (
        f"member {MEMBER_SCHEMA}, fingerprint binary, size bigint, signature binary"
    )
    with working_copy(texts.mapInArrow(compute_sketches, schema)) as sketches:
        by_fingerprint = sketches.filter(F.col("size") > 0).groupBy(
            "fingerprint", "size"
        )
        sets = by_fingerprint.agg(
            F.min("member").alias("member"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        with working_copy(
            sets.withColumn("key", F.col("member.key"))
        ) as materialized_sets:
            yield sketches.select("member", "fingerprint"), materialized_sets


@contextmanager
def _group_into_tiles(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> Iterator[GroupedData]:
    """Yield the sets that share a trie node, with their texts, grouped so each pair is compared in exactly one tile.

    A set's block is derived from its anchor, the smallest key it shares a node with. This co-locates a cluster of
    near-duplicates, so its texts are shuffled once rather than once per tree. Large clusters span several blocks.
    """
    with (
        shared_nodes(sets, settings.forest) as nodes,
        working_copy(_assign_blocks(sets, nodes, settings)) as set_blocks,
        working_copy(
            nodes.join(set_blocks.select("key", "block"), "key").drop("anchor")
        ) as node_blocks,
    ):
        routed_sets = set_blocks.join(
            _build_block_routes(node_blocks), "key"
        ).withColumn("doc_id", _member_doc_id("member"))
        texts = join_null_safe(
            routed_sets, get_candidate_texts(docs, set_blocks), ["doc_id", "key"]
        )
        tile_rows = texts.withColumn("other", F.explode("others")).drop("others")
        tile_cols = {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
        yield repartition_across_tasks(
            tile_rows.withColumns(tile_cols), *tile_cols
        ).groupBy(*tile_cols)


def _assign_blocks(
    sets: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    anchors = nodes.groupBy("key").agg(F.min("anchor").alias("anchor"))
    anchored_sets = anchors.join(sets.select("key", "member", "size", "copies"), "key")
    blocks_needed = F.greatest(
        F.count("*") / settings.block_sets, F.sum("size") / settings.block_shingles
    )
    block_counts = anchored_sets.groupBy("anchor").agg(
        F.ceil(blocks_needed).alias("blocks")
    )
    return salted_join(
        anchored_sets,
        block_counts,
        "anchor",
        "inner",
        spread_by=["key"],
        sample_from=anchors,
    ).select(
        "key",
        "member",
        "copies",
        F.xxhash64("anchor", F.pmod("key", "blocks")).alias("block"),
    )


def _build_block_routes(node_blocks: DataFrame) -> DataFrame:
    """Return each set's `nodes` and, as `others`, all blocks present in any of those nodes, including its own."""
    num_lists = F.ceil(F.col("members") / BLOCKS_PER_LIST)
    block_lists = node_blocks.groupBy("node", F.pmod("block", num_lists)).agg(
        F.collect_set("block").alias("blocks")
    )
    node_routes = salted_join(
        node_blocks,
        block_lists.select("node", "blocks"),
        "node",
        "inner",
        spread_by=["key"],
    )
    return node_routes.groupBy("key").agg(
        F.collect_set("node").alias("nodes"),
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("others"),
    )


def _verify_tile(
    tile: pa.Table, settings: JoinSettings
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by member, plus the two row indices and the similarity of each matching pair."""
    tile = tile.sort_by("member")
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    nodes = _DeltaEncodedSets(*ragged.unpack(tile["nodes"].combine_chunks()))
    shingles = _DeltaEncodedSets(
        *shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
    )

    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for row in range(len(tile) - 1):
        later_rows = np.arange(row + 1, len(tile))
        other_rows = (
            later_rows
            if is_single_block
            else later_rows[blocks[later_rows] != blocks[row]]
        )
        candidates = other_rows[nodes.overlaps(row, other_rows) > 0]
        intersection_sizes = shingles.overlaps(row, candidates)
        similarity = intersection_sizes / (
            shingles.sizes[row] + shingles.sizes[candidates] - intersection_sizes
        )
        is_match = similarity >= settings.forest.threshold
        matches.append(
            (np.full(is_match.sum(), row), candidates[is_match], similarity[is_match])
        )
    return tile, *map(np.concatenate, zip(*matches, strict=True))


class _DeltaEncodedSets:
    """The sets of one tile, each stored as edits (additions and removals) against a core of majority elements.

    Two sets differ exactly where their edits differ, so the cost of comparing near-duplicates depends on the number
    of edits rather than on the set size.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        codes = pa.array(elements).dictionary_encode().indices.to_numpy()
        rows = ragged.row_indices_from_offsets(offsets)
        is_core = 2 * np.bincount(codes) > len(self.sizes)
        core = np.flatnonzero(is_core).astype(codes.dtype)
        in_core = is_core[codes]
        # Each core element is in more than half of the sets, so this matrix has fewer than two cells per element.
        is_missing = np.ones((len(self.sizes), len(core)), bool)
        is_missing[rows[in_core], np.searchsorted(core, codes[in_core])] = False
        missing_rows, missing_cols = np.nonzero(is_missing)

        edit_rows = np.concatenate([rows[~in_core], missing_rows])
        edits = np.concatenate([codes[~in_core], core[missing_cols]])[
            np.argsort(edit_rows, kind="stable")
        ]
        self._edit_counts = np.bincount(edit_rows, minlength=len(self.sizes))
        self._edits = ragged.pack(edits, ragged.offsets_from_lengths(self._edit_counts))
        self._marks = np.zeros(len(is_core), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size between the set at `row` and each set in `other_rows`."""
        row_edits = self._edits[row].values.to_numpy()
        other_edits = self._edits.take(other_rows)
        self._marks[row_edits] = True
        is_shared = self._marks[other_edits.values.to_numpy()]
        self._marks[row_edits] = False
        shared_edit_counts = ragged.reduce_rows(
            np.add, is_shared, other_edits.offsets.to_numpy(), np.int64
        )
        symmetric_diff_sizes = (
            len(row_edits) + self._edit_counts[other_rows] - 2 * shared_edit_counts
        )
        return (self.sizes[row] + self.sizes[other_rows] - symmetric_diff_sizes) // 2


def _label_connected_components(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component, given the edges (`left`, `right`)."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
