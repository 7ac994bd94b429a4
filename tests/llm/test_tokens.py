import json
import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers.models import BPE

from kitledger.llm.bpe import BpeCodec, TrieEncoder, _build_trie, _walk_trie
from kitledger.llm.chunks import encode_by_chunks
from kitledger.llm.corpus import read
from kitledger.llm.queries import bpe_round_trip
from kitledger.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from kitledger.llm.vocabulary import Vocabulary, read_tokenizer_file
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    documents,
    load_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "\x1c",
    "　",
    "\0",
    "'s",
    "'",
    "the",
    "aaa",
    "É",
    "ß",
    "12",
]
TEXT_FRAGMENTS += ["...", "🎁", "語", "࢏", "<|endoftext|>", "<|end"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoder() -> TrieEncoder:
    return TrieEncoder(Vocabulary.parse(read_tokenizer_file()))


def encode_texts(encoder: TrieEncoder, texts: list[str]) -> list[list[int]]:
    return pa.concat_arrays(
        list(encode_by_chunks(pa.array(texts), encoder.encode_chunks))
    ).to_pylist()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts) == [library.encode(text).ids for text in texts]


def test_encoding_matches_reference_for_all_tokens_and_long_words(encoder, library):
    texts = [library.decode([token_id]) for token_id in range(50_256)] + [
        "a" * 100_001,
        "a" * 100_000 + "b",
        " " * 5_000,
    ]
    assert encode_texts(encoder, texts) == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


def test_ignores_unreachable_merges():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("a", "b"),
        ("ab", "a"),
        ("a", "aa"),
        ("aa", "a"),
        ("aa", "aa"),
        ("ba", "b"),
    ]
    ids = {
        token: token_id
        for token_id, token in enumerate(
            dict.fromkeys(["a", "b", *map("".join, merges)])
        )
    }
    vocab = Vocabulary(
        {k.encode(): v for k, v in ids.items()},
        {},
        [(a.encode(), b.encode()) for a, b in merges],
    )
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    model = BPE(ids, merges)
    assert encode_texts(TrieEncoder(vocab), words) == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


def test_trie_traverses_shared_prefixes_once(encoder):
    words = [b"inter", b"internal", b"international", b"internet"]
    visited_bytes = []

    def advance_spy(tail: bytes, byte: int):
        visited_bytes.append(byte)
        return encoder._advance(tail, byte)

    assert (
        len(dict(_walk_trie(_build_trie(words), advance_spy, encoder._stay_apart))) == 4
    )
    assert len(visited_bytes) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_codec_round_trips_edge_cases_and_decodes_invalid_ids_like_reference(
    spark, library
):
    codec = BpeCodec(spark)
    docs = make_edge_case_documents(spark, [(6, "é <|endoftext|>🎁", None, None, None)])
    ids = codec.encode(F.col("text"))
    for text, encoded, decoded in docs.select("text", ids, codec.decode(ids)).collect():
        assert (encoded, decoded) == (library.encode(text or "").ids, text or "")
    assert documents(spark, []).select(codec.decode(ids)).collect() == []

    truncated_emoji_ids = [*library.encode("🎁").ids[:-1], 99_999, 64]
    ids_df = make_df(
        spark, "ids array<int>", [(truncated_emoji_ids,), (None,), ([None, -1, 64],)]
    )
    decoded = [text for (text,) in ids_df.select(codec.decode(F.col("ids"))).collect()]
    assert decoded == [library.decode(truncated_emoji_ids), "", "a"]


def test_sample_documents_round_trip(spark, sample_dir):
    digests = read(spark, sample_dir, "documents").select("doc_id", F.sha2("text", 256))
    assert collect_sorted(
        bpe_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    ) == collect_sorted(digests)


def test_rejects_unsupported_tokenizers(tmp_path):
    lowercasing_path = tmp_path / "lowercasing.json"
    lowercasing_path.write_text(
        json.dumps(
            json.loads(read_tokenizer_file()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    for path in (
        lowercasing_path,
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    ):
        with pytest.raises(ValueError, match="not a plain byte-level"):
            read_tokenizer_file(str(path))


def test_token_files_are_standard_orc_with_all_rows_sorted_by_doc_id(
    spark, library, tmp_path, as_if_large
):
    extra_rows = [
        (
            1000 - n,
            f"{generate_text(n, n)} {TEXT_FRAGMENTS[n % len(TEXT_FRAGMENTS)]}",
            None,
            None,
            None,
        )
        for n in range(100)
    ]
    docs = make_edge_case_documents(spark, extra_rows)
    output_dir = tmp_path / "tokens"
    write_token_files(docs, str(output_dir))

    files = sorted(output_dir.glob("*.orc"))
    stored = [
        (row["doc_id"], row["token_ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    expected = [
        (row.doc_id, [*library.encode(row.text or "").ids, 0])
        for row in docs.orderBy("doc_id").collect()
    ]
    assert len(files) > 1
    assert [doc_id for doc_id, _ in stored] == [doc_id for doc_id, _ in expected]
    assert sorted(stored, key=str) == sorted(expected, key=str)

    offsets = accumulate((len(ids) for _, ids in stored[:-1]), initial=0)
    manifest = build_token_manifest(read_token_files(spark, str(output_dir)))
    assert collect_sorted(manifest, "start", "doc_id", "n_tokens", "ids_crc32") == [
        (offset, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, (doc_id, ids) in zip(offsets, stored, strict=True)
    ]


def test_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(
    spark, tmp_path, configure
):
    docs = spark.range(0, 8_000, 2).select(
        F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    output_dir = tmp_path / "tokens"
    write_token_files(
        docs.toDF("doc_id", "text"), str(output_dir), stripe_bytes=64 << 10
    )
    (file,) = output_dir.glob("*.orc")
    num_tasks = (
        read_token_files(spark, str(output_dir))
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert orc.ORCFile(file).nstripes == num_tasks == 4

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = read_token_files(spark, str(output_dir), [doc_id])
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(4_100) == (1, 1_000)
    assert count_matched_and_scanned_rows(4_101) == (0, 0)


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"))
    assert (
        build_token_manifest(
            read_token_files(spark, str(tmp_path / "tokens"))
        ).collect()
        == []
    )
