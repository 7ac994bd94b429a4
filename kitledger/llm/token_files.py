"""ORC storage for a tokenized corpus, supporting parallel reads and per-document lookups during training.

The files contain one row per document, globally sorted by ascending `doc_id`. ORC compresses the token ids with integer
run-length encoding and splits each file into stripes that separate tasks can read. Row indexes and Bloom filters on
`doc_id` let lookups skip stripes and row groups that do not contain the document.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kitledger.llm import ragged
from kitledger.llm.chunks import encode_by_chunks, merge_chunks
from kitledger.llm.corpus import sanitize_text
from kitledger.llm.vocabulary import Vocabulary, read_tokenizer_file
from kitledger.operators.ordered import with_running_total
from kitledger.scratch import working_copy

SCHEMA = "doc_id bigint, file_order bigint, n_tokens bigint, token_ids array<int>"
CHUNKS_PER_CALL = 100


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    *,
    eos_token_id: int = 0,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1_000,
) -> None:
    """Encode each text with the tokenizers library, append `eos_token_id`, and write to the new directory `path`.

    A null or empty text is encoded as just the EOS token. All rows are written: null `doc_id` values sort first,
    and duplicate ids are ordered by text hash. Empty input produces a directory with no rows.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = ordered.select(
        "doc_id",
        _encode_token_ids(docs.sparkSession, tokenizer_file, eos_token_id).alias(
            "token_ids"
        ),
    )
    token_df = encoded.select(
        "doc_id",
        F.monotonically_increasing_id().alias("file_order"),
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.rows.between.memory.checks": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    token_df.write.options(**orc_options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the token files, optionally filtered to `doc_ids`. The filter is pushed down to skip row groups."""
    token_df = spark.read.schema(SCHEMA).orc(path)
    return (
        token_df
        if doc_ids is None
        else token_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(token_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `start` offset in the global token stream, `n_tokens` and `ids_crc32` checksum.

    The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
    """

    @F.arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.unpack(id_lists)
        return pa.array(
            [
                zlib.crc32(row_ids.astype("<u4"))
                for row_ids in np.split(ids, offsets[1:-1])
            ],
            pa.int64(),
        )

    checksums = token_df.select(
        "doc_id", "file_order", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
    with working_copy(checksums) as materialized:
        totals = with_running_total(materialized, ["file_order"], "n_tokens")
    return totals.select(
        "doc_id",
        (F.col("running_total") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def _encode_token_ids(
    spark: SparkSession, tokenizer_file: str | None, eos_token_id: int
) -> Column:
    """Return the token ids of `text` followed by `eos_token_id`. Each distinct chunk in a batch is encoded once."""
    tokenizer_json = read_tokenizer_file(tokenizer_file)
    broadcast = spark.sparkContext.broadcast(
        (
            tokenizer_json,
            np.array(list(map(len, Vocabulary.parse(tokenizer_json).spellings()))),
        )
    )

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, so prevent the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast.value[0])
        token_lengths = broadcast.value[1]
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(chunks: pa.Array) -> pa.ListArray:
            texts = merge_chunks(chunks, CHUNKS_PER_CALL).to_pylist()
            encodings = (
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
                for text in texts
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            chunk_offsets = ragged.unpack_bytes(chunks)[1]
            return ragged.pack(
                ids,
                np.searchsorted(
                    ragged.offsets_from_lengths(token_lengths[ids]), chunk_offsets
                ),
            )

        for texts in batches:
            for id_lists in encode_by_chunks(texts, encode):
                ids, offsets = ragged.unpack(id_lists)
                yield ragged.pack(
                    np.insert(ids, offsets[1:], eos_token_id),
                    offsets + np.arange(len(offsets)),
                )

    return tokenize("text")
