"""Tokenize a batch of texts by encoding each distinct chunk only once.

A byte-level pre-tokenizer never merges a non-whitespace character with the whitespace that follows it. Splitting
at those points yields chunks, usually a space plus a word, that can be tokenized independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from kitledger.llm import ragged

# Larger slices deduplicate better, because a smaller fraction of their chunks is distinct.
MAX_SLICE_BYTES = 16 << 20
MAX_WHITE_SPACE_CODE_POINT = 0x3000


def _build_white_space_end_mask() -> np.ndarray:
    """Build a lookup table of bytes that can end a UTF-8 whitespace character. Text is never split after these."""
    mask = np.zeros(256, bool)
    mask[
        [
            chr(code).encode()[-1]
            for code in range(MAX_WHITE_SPACE_CODE_POINT + 1)
            if chr(code).isspace()
        ]
    ] = True
    return mask


WHITE_SPACE_END_MASK = _build_white_space_end_mask()


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of non-null `texts` in batches. `encode` maps distinct chunks to their token ids."""
    for text_slice in ragged.iter_slices(texts, MAX_SLICE_BYTES):
        chunks, chunk_offsets = _split_into_chunks(texts[text_slice])
        pa.default_memory_pool().release_unused()
        token_ids = encode(chunks.dictionary)
        for output_slice in ragged.iter_slices(texts[text_slice]):
            bounds = chunk_offsets[output_slice.start : output_slice.stop + 1]
            yield ragged.concatenate_rows(
                token_ids.take(chunks.indices[bounds[0] : bounds[-1]]),
                bounds - bounds[0],
            )
        del chunks, token_ids
        # Spark reuses the worker for later tasks, so release the freed buffers that Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()


def merge_chunks(chunks: pa.Array, max_chunks: int) -> pa.Array:
    """Concatenate adjacent chunks into texts of up to `max_chunks` chunks, merging only at valid split points."""
    content, offsets = ragged.unpack_bytes(chunks)
    keep_boundary = ~_split_point_mask(content)[offsets]
    keep_boundary[::max_chunks] = True
    return ragged.pack_bytes(content, offsets[keep_boundary]).view(pa.string())


def _split_point_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or newline follows a non-whitespace character."""
    mask = np.zeros(len(content) + 1, bool)
    mask[1:-1] = (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    ) & ~WHITE_SPACE_END_MASK[content[:-1]]
    return mask


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and the index of each text's first chunk."""
    content, offsets = ragged.unpack_bytes(texts)
    is_split_point = _split_point_mask(content)
    is_split_point[offsets] = True
    splits = np.flatnonzero(is_split_point)
    return ragged.pack_bytes(content, splits).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(splits, offsets)
