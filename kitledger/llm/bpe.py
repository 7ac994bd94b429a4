"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes encode to those same two tokens. The encoding of a prefix is therefore determined by its last token and
the encoding of the preceding bytes. Each task builds a trie of the distinct words in its texts and traverses it depth
first, computing one last token per node, so a common prefix is encoded only once.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from kitledger.llm import ragged
from kitledger.llm.chunks import encode_by_chunks
from kitledger.llm.vocabulary import Vocabulary, read_tokenizer_file

# The pre-tokenization pattern that a byte-level tokenizer uses to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Beyond Latin, Greek and Cyrillic, what counts as a letter depends on the Unicode version of the regex engine.
UNICODE_FALLBACK_PATTERN = r"[^\x00-\u052f]"
CHUNKS_PER_TRIE = 50_000
DECODE_BATCH_SIZE = 256


class BpeCodec:
    """BPE column functions backed by a tokenizer file that is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None) -> None:
        self._content = spark.sparkContext.broadcast(
            read_tokenizer_file(tokenizer_file)
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array; added tokens map to their own ids."""
        tokenizer_broadcast = self._content

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = TrieEncoder(Vocabulary.parse(tokenizer_broadcast.value))
            for texts in batches:
                yield from encode_by_chunks(texts.fill_null(""), encoder.encode_chunks)

        return bpe_encode(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including added tokens. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        tokenizer_broadcast = self._content

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _make_decoder(Vocabulary.parse(tokenizer_broadcast.value))
            for id_lists in batches:
                for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
                    yield decode(id_lists[start : start + DECODE_BATCH_SIZE])

        return bpe_decode(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text into a struct of `ids` and `decoded`, using one Python worker instead of two."""
        tokenizer_broadcast = self._content

        @F.arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary.parse(tokenizer_broadcast.value)
            encoder = TrieEncoder(vocabulary)
            decode = _make_decoder(vocabulary)
            for texts in batches:
                for ids in encode_by_chunks(texts.fill_null(""), encoder.encode_chunks):
                    yield pa.StructArray.from_arrays(
                        [ids, decode(ids)], ["ids", "decoded"]
                    )

        return bpe_round_trip(F.make_valid_utf8(text))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of 32-bit token ids to text."""
    token_bytes = pa.array([*vocabulary.spellings(), b""])

    def decode(id_lists: pa.Array) -> pa.Array:
        token_ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(token_bytes) - 1,
        )
        flat_bytes, offsets = ragged.unpack_bytes(token_bytes.take(token_ids))
        texts = ragged.pack_bytes(
            flat_bytes, offsets[ragged.list_offsets(id_lists)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode


class TrieEncoder:
    """BPE encoder that traverses a trie of words, using the merge trees of the vocabulary's tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._added = vocabulary.added
        self._split = _make_pre_tokenizer(vocabulary.added)
        self._ids = {
            token: token_id
            for token, token_id in vocabulary.ids.items()
            if len(token) == 1
        }
        self._pair_ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token_id: (-1, token_id, token_id) for token_id in self._ids.values()
        }
        known_tokens = set(self._ids)
        for rank, (left, right) in enumerate(vocabulary.merges):
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before the merges that make its parts."
                )
            known_tokens.add(left + right)
            # Skip unreachable merges: their parts can never be adjacent.
            if (
                left in self._ids
                and right in self._ids
                and self._stay_apart(self._ids[left], self._ids[right])
            ):
                token_id = self._ids[left + right] = vocabulary.ids[left + right]
                self._pair_ranks[self._ids[left], self._ids[right]] = rank
                self._origins[token_id] = (rank, self._ids[left], self._ids[right])
        self._prefixes = {
            token[:length] for token in self._ids for length in range(1, len(token) + 1)
        }

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token ids. Sorting lets the trie be built and traversed one bounded subtree at a time."""
        order = pc.sort_indices(chunks).to_numpy()
        is_compatible = cache(self._stay_apart)
        advance = cache(self._advance)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(order), CHUNKS_PER_TRIE):
            word_lists = [
                self._split(chunk)
                for chunk in chunks.take(
                    order[start : start + CHUNKS_PER_TRIE]
                ).to_pylist()
            ]
            words = pa.array(
                chain.from_iterable(word_lists), pa.binary()
            ).dictionary_encode()
            distinct_words = words.dictionary.to_pylist()
            ids_by_word = dict(
                _walk_trie(_build_trie(distinct_words), advance, is_compatible)
            )
            ids_by_word.update(
                (token, [token_id]) for token, token_id in self._added.items()
            )
            encoded_words = pa.array(
                [ids_by_word[word] for word in distinct_words], pa.list_(pa.int32())
            ).take(words.indices)
            encoded.append(
                ragged.concatenate_rows(
                    encoded_words,
                    ragged.offsets_from_lengths(
                        [len(word_list) for word_list in word_lists]
                    ),
                )
            )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible: their concatenated bytes encode to the same two tokens.

        Undoes their merges in reverse rank order. At no step may the pair at the boundary have an earlier merge.
        """
        rank_limit = np.inf
        while self._pair_ranks.get((left, right), np.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary pair wins a tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _advance(self, suffix: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Consume a byte; return the longest suffix that is a token prefix, and (id, length) of tokens ending here."""
        suffix += bytes([byte])
        while suffix not in self._prefixes:
            suffix = suffix[1:]
        candidates = (suffix[start:] for start in range(len(suffix)))
        return suffix, [
            (self._ids[candidate], len(candidate))
            for candidate in candidates
            if candidate in self._ids
        ]


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of distinct words as nested dicts keyed by byte. A single-word subtree is stored as that word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (edge := word[depth : depth + 1]) in node:
            child = node[edge]
            depth += 1
            if isinstance(child, bytes):
                child = node[edge] = {child[depth : depth + 1]: child}
            node = child
        node[edge] = word
    return root


def _walk_trie(
    trie: dict, advance: Callable, is_compatible: Callable
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each word with its ids. `path` holds (last token, its length, suffix) per prefix of the current node."""
    path, stack = [(None, 0, b"")], [(0, b"", trie)]
    while stack:
        depth, edge, node = stack.pop()
        del path[depth + 1 :]
        is_word = isinstance(node, bytes)
        for byte in node[depth:] if is_word else edge:
            suffix, candidates = advance(path[-1][2], byte)
            for token, length in candidates:
                previous_token = path[-length][0]
                if previous_token is None or is_compatible(previous_token, token):
                    path.append((token, length, suffix))
                    break
        end = len(path) - 1
        if is_word:
            ids = []
            while end:
                ids.append(path[end][0])
                end -= path[end][1]
            yield node, ids[::-1]
        else:
            stack += [(end, edge, child) for edge, child in node.items()]


def _make_pre_tokenizer(added_tokens: Iterable[bytes]) -> Callable[[str], list[str]]:
    """Build a function that splits text into added tokens and words."""
    find_words = regex.compile(WORD_PATTERN).findall
    library_splitter = ByteLevel(add_prefix_space=False)
    added_pattern = (
        "|".join(
            regex.escape(token.decode())
            for token in sorted(added_tokens, key=len, reverse=True)
        )
        or "(?!)"
    )
    split_on_added_tokens = regex.compile(f"({added_pattern})").split
    needs_fallback = regex.compile(f"{UNICODE_FALLBACK_PATTERN}|{added_pattern}").search

    def split(text: str) -> list[str]:
        if not needs_fallback(text):
            return find_words(text)
        words = []
        for index, part in enumerate(split_on_added_tokens(text)):
            spans = (
                [(0, len(part))]
                if index % 2
                else [span for _, span in library_splitter.pre_tokenize_str(part)]
            )
            words += [part[start:end] for start, end in spans]
        return words

    return split
