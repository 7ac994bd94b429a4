"""Builders for small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
# Names the operators use for intermediate and output columns, for testing column name collisions.
CONFLICTING_COLUMN_NAMES = "key row label score member number words shard slot count position secrets ids token_ids".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


PLAIN = generate_text(-1, 40)
OTHER = generate_text(-2, 40)
LONG = generate_text(-3, 60_000)
# Nulls in every column, blank texts, a very long text, a duplicate row, a duplicate ID, and a copy with a null ID.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \n\t", "aa", "web", 3),
    (4, LONG, "aa", None, len(LONG)),
    (5, PLAIN, "aa", "web", len(PLAIN)),
    (5, PLAIN, "aa", "web", len(PLAIN)),
    (5, OTHER, None, "web", len(OTHER)),
    (None, PLAIN, "aa", "books", None),
]


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
