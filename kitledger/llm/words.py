"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kitledger.llm import ragged

PUNCTUATION = r"[^\p{L}\p{N}\p{M}]+"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(
    texts: pa.Array, *, drop_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row offsets of lowercased words, split on whitespace and optionally on punctuation."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    distinct_tokens = pc.utf8_lower(encoded.dictionary)
    if drop_punctuation:
        words = pc.split_pattern_regex(distinct_tokens, PUNCTUATION)
    else:
        words = ragged.pack(distinct_tokens, np.arange(len(distinct_tokens) + 1))
    word_bytes = words.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(word_bytes).to_numpy() > 0
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            word_bytes.to_numpy(zero_copy_only=False)[is_nonempty],
        ),
        np.uint64,
    )
    token_hashes = ragged.pack(
        hashes, ragged.offsets_from_lengths(is_nonempty)[words.offsets.to_numpy()]
    )
    return ragged.unpack(
        ragged.concatenate_rows(
            token_hashes.take(encoded.indices), tokens.offsets.to_numpy()
        )
    )


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of `size` words within a row, and its start index in `words`."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(size):
        hashes = (hashes ^ (hashes >> 32) ^ words[shift : shift + count]) * GOLDEN_RATIO
    row_indices = ragged.row_indices_from_offsets(offsets)
    starts = np.flatnonzero(row_indices[:count] == row_indices[size - 1 :])
    return hashes[starts], starts


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, with row offsets.

    A text with fewer than `size` words is padded to a single shingle. A blank text has no shingles.
    """
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    offsets = ragged.offsets_from_lengths(lengths + padding)
    shingles, starts = ngram_hashes(words, offsets, size)
    offsets = np.searchsorted(starts, offsets)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], ragged.offsets_from_lengths(is_first)[offsets]
