"""Detect benchmark items in training documents, including partially edited or reworded copies.

Every word n-gram of an item is a seed. Wherever a document contains a seed, the surrounding passage is aligned with
the item using Smith-Waterman. Word comparison ignores case and punctuation. Frequent n-grams are kept as seeds,
because a widely copied leak makes its own n-grams frequent. Each occurrence costs one alignment per item that
contains the n-gram.

Null and empty texts never match, on either side, and neither do items shorter than a seed. Duplicate items count
once. Each document row is evaluated on its own text, even if its `doc_id` is null or duplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.llm import ragged
from kitledger.llm.alignment import MATCH, align
from kitledger.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    sanitize_text,
)
from kitledger.llm.words import ngram_hashes, word_hashes
from kitledger.operators.keys import join_null_safe
from kitledger.operators.skew import salted_join
from kitledger.scratch import materialize, working_copy

# Longer items are split into parts of this many words with 50% overlap, which bounds the cost of each alignment.
WORDS_PER_PART = 256
# The broadcast Bloom filter has one 64-bit cell per benchmark n-gram, capped at 32 MB. Exceeding the cap only
# raises the false positive rate.
MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for seeding an alignment and for classifying it as a leak.

    A passage is aligned with an item if they share `seed_words` consecutive words, regardless of other documents.

    An alignment is a leak if it scores at least `min_similarity` times the score of a verbatim copy. That threshold
    is floored at the score of `min_words` exact matches (or of the whole item, if shorter) and capped at the score
    of `enough_words` exact matches.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 25

    def passing_score(self, length: Column) -> Column:
        required_words = F.least(length * self.min_similarity, F.lit(self.enough_words))
        return MATCH * F.greatest(
            required_words, F.least(length, F.lit(self.min_words))
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the best alignment for each document and each benchmark item (`item_id`, `text`) that it leaks.

    Columns: `doc_id`, `item_id`, `similarity` (1 for a verbatim copy), `word_start` and `word_end` (exclusive).
    """
    return _compute_leaks(docs, benchmark, rules).drop("key")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the leaked item count `n_items` and the max `similarity` per row of `docs`."""
    grouped_leaks = _compute_leaks(docs, benchmark, rules).groupBy("doc_id", "key")
    leak_stats = grouped_leaks.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return join_null_safe(
        select_keyed_texts(docs).drop("text"), leak_stats, ["doc_id", "key"], "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that leak no benchmark item, preserving duplicates and all columns."""
    contaminated_keys = broadcast_if_small(
        _compute_leaks(docs, benchmark, rules).select("doc_id", "key")
    )
    keyed_rows = docs.select(
        "doc_id", row_key().alias("key"), F.struct("*").alias("row")
    )
    return join_null_safe(
        keyed_rows, contaminated_keys, ["doc_id", "key"], "left_anti"
    ).select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    with (
        working_copy(_split_items_into_parts(benchmark)) as parts,
        working_copy(_build_item_ngrams(parts, rules.seed_words)) as ngrams,
        working_copy(_find_ngram_hits(docs, ngrams, rules.seed_words)) as hits,
        working_copy(_build_candidate_passages(hits, ngrams)) as passages,
        working_copy(_with_passage_words(passages, docs)) as tokenized_passages,
    ):
        leaks = _align_passages(tokenized_passages, parts).filter(
            F.col("score") >= rules.passing_score(F.col("length"))
        )
        similarity = F.col("score") / (MATCH * F.col("length"))
        best_alignment = F.max(
            F.struct(similarity.alias("similarity"), "word_start", "word_end")
        ).alias("best")
        group_cols = ["doc_id", "key", "item_id"]
        return materialize(
            leaks.groupBy(*group_cols).agg(best_alignment).select(*group_cols, "best.*")
        )


def _split_words(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in ragged.iter_slices(texts):
                hashes, offsets = word_hashes(texts[text_slice], drop_punctuation=True)
                yield ragged.pack(hashes.view(np.int64), offsets)

    return hash_words(text)


def _split_items_into_parts(benchmark: DataFrame) -> DataFrame:
    """Split each item into overlapping parts (`part`, `item_id`, `item_words`) that cover all of its words."""
    stride = WORDS_PER_PART // 2
    items = benchmark.select("item_id", _split_words(sanitize_text()).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
    )
    word_slices = F.transform(
        starts, lambda start: F.slice("words", start, WORDS_PER_PART)
    )
    parts = items.select(
        "item_id", F.explode(word_slices).alias("item_words")
    ).distinct()
    return parts.withColumn("part", F.xxhash64("item_id", "item_words"))


def _build_item_ngrams(parts: DataFrame, ngram_size: int) -> DataFrame:
    """Return every `ngram` of every `part`, with its `offset` in the part and the part's `length`."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = ragged.unpack(batch["item_words"])
            hashes, starts = ngram_hashes(words.view(np.uint64), offsets, ngram_size)
            rows = ragged.row_indices_from_offsets(offsets)[starts]
            columns = [
                batch["part"].take(rows),
                hashes.view(np.int64),
                starts - offsets[rows],
                np.diff(offsets)[rows],
            ]
            yield pa.record_batch(columns, ["part", "ngram", "offset", "length"])

    schema = "part bigint, ngram bigint, offset bigint, length bigint"
    return parts.select("part", "item_words").mapInArrow(extract_ngrams, schema)


def _find_ngram_hits(docs: DataFrame, ngrams: DataFrame, ngram_size: int) -> DataFrame:
    """Return (`key`, `ngram`, `position`) for each benchmark n-gram in a document, plus some false positives.

    A single-hash Bloom filter discards other n-grams before they become rows. A later join removes false positives.
    """
    num_cells = min(max(ngrams.count(), 1 << 16), MAX_FILTER_CELLS)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned("ngram", 58).cast("int"),
    )
    nonzero_cells = (
        ngrams.groupBy(F.pmod("ngram", F.lit(num_cells)))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    filter_bits = np.zeros(num_cells, np.int64)
    filter_bits[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(filter_bits.view(np.uint64))

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in ragged.iter_slices(batch["text"], 4 << 20):
                words, offsets = word_hashes(
                    batch["text"][text_slice], drop_punctuation=True
                )
                hashes, starts = ngram_hashes(words, offsets, ngram_size)
                hits = np.flatnonzero(
                    (
                        bloom_filter.value[hashes.view(np.int64) % num_cells]
                        >> (hashes >> 58)
                    )
                    & 1
                )
                hashes = hashes[hits].view(np.int64)
                starts = starts[hits]
                rows = np.searchsorted(offsets, starts, side="right") - 1
                columns = [
                    batch["key"][text_slice].take(rows),
                    hashes,
                    starts - offsets[rows],
                ]
                yield pa.record_batch(columns, ["key", "ngram", "position"])

    schema = "key bigint, ngram bigint, position bigint"
    return (
        select_keyed_texts(docs).select("key", "text").mapInArrow(probe_filter, schema)
    )


def _build_candidate_passages(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return candidate spans (`key`, `part`, `length`, `first`, `last`).

    Each span covers the item position implied by the seeds, padded by the part's length on both sides.
    """
    seed_matches = salted_join(
        hits, seeds, "ngram", "inner", spread_by=["key", "position"]
    )
    length = F.col("length")
    item_start = F.col("position") - F.col("offset")
    return seed_matches.groupBy(
        "key", "part", "length", F.floor(item_start / length).alias("stretch")
    ).agg(
        F.greatest(F.min(item_start) - length, F.lit(0)).alias("first"),
        (F.max(item_start) + 2 * length).alias("last"),
    )


def _with_passage_words(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `doc_id` and `words` to each passage. Each document is tokenized once, regardless of its passage count."""
    doc_spans = passages.groupBy("key").agg(
        F.collect_list(F.struct("part", "length", "first", "last")).alias("spans")
    )
    # Force a sort-merge join: passages grow with the corpus and are far larger in memory than on disk, so they
    # must never be broadcast.
    tokenized = (
        select_keyed_texts(docs)
        .join(doc_spans.hint("merge"), "key")
        .withColumn("words", _split_words(F.col("text")))
    )
    passage_words = F.slice(
        "words",
        (F.col("first") + 1).cast("int"),
        (F.col("last") - F.col("first")).cast("int"),
    )
    return tokenized.select("doc_id", "key", "words", F.inline("spans")).withColumn(
        "words", passage_words
    )


def _align_passages(passages: DataFrame, parts: DataFrame) -> DataFrame:
    """Align each passage with its item and return the `score` and the aligned word range in the document."""

    @F.arrow_udf("score int, start int, end int")
    def align_batch(items: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(align(items, texts).T), ["score", "start", "end"]
        )

    pairs = salted_join(passages, parts, "part", "inner", spread_by=["key"])
    scored = pairs.select("*", F.inline(F.array(align_batch("item_words", "words"))))
    return scored.select(
        *["doc_id", "key", "item_id", "length", "score"],
        (F.col("first") + F.col("start")).alias("word_start"),
        (F.col("first") + F.col("end")).alias("word_end"),
    )
