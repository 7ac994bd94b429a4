"""Hashed character n-gram features for the toxicity and language classifiers."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.llm import ragged

# Number of characters hashed per block. Keeps the working arrays in the CPU cache regardless of text length.
RUN_LENGTH = 1 << 17
GOLDEN_RATIO = np.uint32(0x9E3779B1)
SPACE = ord(" ")

# Byte lookup table that maps ASCII non-letters to a space (word separator) and leaves all other bytes unchanged.
ASCII_FOLDING = np.array(
    [code if chr(code).isalpha() or code > 127 else SPACE for code in range(256)],
    np.uint8,
)


class SparseCounts(NamedTuple):
    """A text-by-bucket count matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CharNgrams:
    """Hashes all character n-grams of length `shortest` to `longest` into `2 ** bits` buckets.

    Texts are lowercased and space-padded; each run of ASCII digits, punctuation and whitespace collapses to one space.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def counts(self, texts: pa.Array) -> Iterator[tuple[slice, SparseCounts]]:
        """Yield the n-gram counts of non-null `texts` in batches of rows."""
        for rows in ragged.iter_slices(
            texts, RUN_LENGTH // 2, max_rows=1 << (32 - self.bits)
        ):
            characters, row_bits = self._characters(texts[rows])
            keys, counts = self._count_run(characters, row_bits, 0)
            for start in range(RUN_LENGTH, len(characters), RUN_LENGTH):
                keys, counts = _merged(
                    (keys, counts), self._count_run(characters, row_bits, start)
                )
            first_keys = np.arange(rows.stop - rows.start, dtype=np.uint32) << self.bits
            offsets = np.append(np.searchsorted(keys, first_keys), len(keys))
            yield rows, SparseCounts(
                offsets, (keys & (self.buckets - 1)).astype(np.intp), counts
            )

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points of all texts, and each one's row index shifted above the bucket bits."""
        flat_bytes, offsets = ragged.unpack_bytes(pc.utf8_lower(texts))
        normalized = ragged.pack_bytes(ASCII_FOLDING[flat_bytes], offsets).view(
            pa.string()
        )
        padded = [f" {text} " for text in normalized.to_pylist()]
        characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_bits = np.repeat(
            np.arange(len(padded), dtype=np.uint32) << self.bits,
            [len(text) for text in padded],
        )
        keep_mask = characters != SPACE
        keep_mask[1:] |= keep_mask[:-1] | (row_bits[1:] != row_bits[:-1])
        keep_mask[0] = True
        return characters[keep_mask], row_bits[keep_mask]

    def _count_run(
        self, characters: np.ndarray, row_bits: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row, bucket) keys and counts of the n-grams that begin in the block at `start`."""
        block = slice(start, start + RUN_LENGTH + self.longest - 1)
        characters = characters[block]
        row_bits = row_bits[block]
        hashes = np.zeros(len(characters), np.uint32)
        keys = []
        for size in range(1, self.longest + 1):
            last = slice(size - 1, size - 1 + RUN_LENGTH)
            first = slice(0, len(characters[last]))
            hashes = (
                hashes[first] ^ (hashes[first] >> 15) ^ characters[last]
            ) * GOLDEN_RATIO
            if size >= self.shortest:
                keys.append(
                    (row_bits[first] | (hashes >> (32 - self.bits)))[
                        row_bits[first] == row_bits[last]
                    ]
                )
        sorted_keys = np.sort(np.concatenate(keys))
        starts = ragged.find_run_starts(sorted_keys)
        return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def _merged(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(arrays) for arrays in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = ragged.find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def count_ngrams_by_label(
    examples: DataFrame, ngrams: CharNgrams, *, once_per_text: bool = False
) -> DataFrame:
    """Aggregate non-null (`label`, `text`) rows to (`label`, `bucket`, `count`); bucket -1 counts the label's texts.

    Each partition is pre-aggregated before the shuffle, so a dominant label does not cause skew.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
        for batch in batches:
            for rows, (offsets, buckets, counts) in ngrams.counts(batch["text"]):
                for label, start, stop in zip(
                    batch["label"][rows], offsets[:-1], offsets[1:], strict=True
                ):
                    label_counts = counts_by_label[label]
                    label_counts[0] += 1
                    label_counts[1:][buckets[start:stop]] += (
                        1 if once_per_text else counts[start:stop]
                    )
        for label, label_counts in counts_by_label.items():
            nonzero = np.flatnonzero(label_counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero - 1,
                    "count": label_counts[nonzero],
                }
            )

    schema = f"label {dict(examples.dtypes)['label']}, bucket bigint, count bigint"
    partial_counts_df = examples.select("label", "text").mapInArrow(
        aggregate_partition, schema
    )
    return partial_counts_df.groupBy("label", "bucket").agg(
        F.sum("count").alias("count")
    )
