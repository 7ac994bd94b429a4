"""License notice detection using only Spark SQL expressions.

Texts are tokenized into lowercase words without punctuation and split into overlapping windows of word shingles.
A template becomes a candidate for a document when any of their windows share a MinHash band. Candidates are then
verified by computing the exact fraction of the template's shingles that the document contains.

Null and empty texts match no license. Each row is evaluated on its own text, even if its `doc_id` is null or
duplicated.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.functions.evaluation import with_pushdown_barrier
from kitledger.llm.corpus import select_keyed_texts, get_candidate_texts
from kitledger.llm.license_templates import STANDARD_TEMPLATES, Template
from kitledger.operators.keys import join_null_safe
from kitledger.scratch import materialize, working_copy

SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 6
MAX_HASHES = 128
# Templates and their band keys are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARACTERS = 500_000


class Banding(NamedTuple):
    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def min_guaranteed_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best window-pair Jaccard similarity for a text that matches a template of this size.

    Shingles missing from an edited copy split the remainder into runs, at least one of which has at least the average
    length. Some text window covers `overlap` shingles of that run, and the template has a window at every offset.
    """
    min_matched = math.ceil(num_shingles * min_containment - 1e-9)
    run_length = math.ceil(min_matched / (num_shingles - min_matched + 1))
    overlap = min(run_length, WINDOW, math.ceil((run_length + WINDOW - STRIDE) / 2))
    return overlap / (WINDOW + min(num_shingles, WINDOW) - overlap)


def choose_banding(similarity: float, probability: float) -> Banding:
    """Choose the most selective banding within the hash budget that retrieves `similarity` with `probability`."""

    def banding_for_rows(rows: int) -> Banding:
        min_bands = (
            1
            if similarity == 1
            else math.log(1 - probability) / math.log(1 - similarity**rows)
        )
        return Banding(math.ceil(min_bands), rows)

    feasible = [
        option
        for option in map(banding_for_rows, range(2, 5))
        if option.bands * option.rows <= MAX_HASHES
    ]
    return feasible[-1] if feasible else banding_for_rows(1)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    *,
    min_containment: float = 0.8,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Return each input row's `doc_id`, sorted `licenses`, and best `containments` (0 to 1) per license.

    The banding is chosen so that even the worst-case copy that meets `min_containment` is retrieved with
    `collision_probability`. Among similar templates, a match is suppressed if another covers all of its matched
    shingles and has either more matched shingles or a higher containment. Templates need at least three words.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all; scan for them in turns."
        )
    template_df = _build_template_table(docs.sparkSession, templates)
    sizes = template_df.agg(F.collect_set(F.size("wanted"))).first()[0]
    if min(sizes, default=0) == 0:
        raise ValueError(
            f"There must be templates, and each needs at least {SHINGLE_WORDS} words."
        )
    banding = choose_banding(
        min(min_guaranteed_similarity(size, min_containment) for size in sizes),
        collision_probability,
    )

    template_bands = _compute_band_keys(
        template_df.select("template", "text"), 1, banding
    ).distinct()
    doc_bands = _compute_band_keys(
        select_keyed_texts(docs).select("key", "text"), STRIDE, banding
    )
    collisions = (
        doc_bands.join(F.broadcast(template_bands), "band_key")
        .select("key", "template")
        .distinct()
    )
    with working_copy(collisions) as candidates:
        matches = materialize(
            _aggregate_matches_by_document(
                _verify_candidates(docs, candidates, template_df, min_containment)
            )
        )
    return join_null_safe(
        select_keyed_texts(docs).drop("text"), matches, ["doc_id", "key"], "left"
    ).select(
        "doc_id",
        F.coalesce("found.license", F.array()).alias("licenses"),
        F.coalesce("found.containment", F.array()).alias("containments"),
    )


def _split_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_shingles(words: Column) -> Column:
    """Return the distinct shingles as space-separated strings."""
    ngrams = F.transform(
        words, lambda _, start: F.slice(words, start + 1, SHINGLE_WORDS)
    )
    full_ngrams = F.filter(ngrams, lambda ngram: F.size(ngram) == SHINGLE_WORDS)
    return F.array_distinct(
        F.transform(full_ngrams, lambda ngram: F.array_join(ngram, " "))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build one row per template with its index (`template`), `license`, `text` and shingles (`wanted`)."""
    template_array = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    rows = spark.range(0, 1, 1, 1).select(
        F.posexplode(template_array).alias("template", "fields")
    )
    parsed = rows.select(
        "template",
        F.col("fields")[0].alias("license"),
        F.col("fields")[1].alias("text"),
    )
    return (
        parsed.withColumn("words", _split_words("text"))
        .withColumn("wanted", _distinct_shingles(F.col("words")))
        .drop("words")
    )


def _compute_band_keys(texts: DataFrame, stride: int, banding: Banding) -> DataFrame:
    """Expand (id, `text`) rows into one (id, `band_key`) row per band of each window.

    Windows and bands are generated and consumed in a single codegen stage, so they are never stored or shuffled.
    """
    id_col = texts.columns[0]
    tokenized = texts.select(
        id_col, with_pushdown_barrier(_split_words("text")).alias("words")
    )
    shingle_count = F.size("words") - (SHINGLE_WORDS - 1)
    starts = F.sequence(
        F.lit(0),
        F.greatest(shingle_count - WINDOW + stride - 1, F.lit(0)),
        F.lit(stride),
    )
    windows = tokenized.filter(shingle_count > 0).select(
        id_col, "words", F.explode(starts).alias("start")
    )

    def hash_shingle(offset: int) -> Column:
        first_word = F.least(F.col("start") + offset, shingle_count - 1)
        return F.xxhash64(
            *[F.get("words", first_word + i) for i in range(SHINGLE_WORDS)]
        )

    shingle_cols = [f"shingle_{offset}" for offset in range(WINDOW)]
    hashed = windows.select(
        id_col,
        *[hash_shingle(offset).alias(name) for offset, name in enumerate(shingle_cols)],
    )
    banded = hashed.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1))).alias("band")
    )

    def min_hash(row: int) -> Column:
        permutation = (F.col("band") * banding.rows + row).cast("bigint")
        return F.least(
            *[F.xxhash64(F.col(name).bitwiseXOR(permutation)) for name in shingle_cols]
        )

    return banded.select(
        id_col, F.xxhash64(*map(min_hash, range(banding.rows))).alias("band_key")
    )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    template_df: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return the candidates that meet `min_containment`, with their `license`, `matched` shingles and `containment`."""
    templates_by_key = candidates.groupBy("key").agg(
        F.collect_list("template").alias("templates")
    )
    texts = get_candidate_texts(docs, candidates).join(templates_by_key, "key")
    tokenized = texts.select(
        "doc_id",
        "key",
        "templates",
        with_pushdown_barrier(_split_words("text")).alias("words"),
    )
    shingled = tokenized.select(
        "*", with_pushdown_barrier(_distinct_shingles(F.col("words"))).alias("held")
    )
    pairs = shingled.select("*", F.explode("templates").alias("template")).join(
        F.broadcast(template_df), "template"
    )
    compared = pairs.select(
        "*", with_pushdown_barrier(F.array_intersect("held", "wanted")).alias("matched")
    )
    scored = compared.withColumn("containment", F.size("matched") / F.size("wanted"))
    return scored.filter(F.col("containment") >= min_containment).select(
        "doc_id", "key", "license", "matched", "containment"
    )


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    """Collect each document's (license, containment) pairs into `found`, dropping matches superseded by another."""
    matched = F.col("matched")
    containment = F.col("containment")

    def is_superseded_by(other: Column) -> Column:
        is_subset = F.size(F.array_except(matched, other["matched"])) == 0
        return is_subset & (
            (F.size(other["matched"]) > F.size(matched))
            | (other["containment"] > containment)
        )

    doc_matches = F.collect_list(F.struct("matched", "containment")).over(
        Window.partitionBy("doc_id", "key")
    )
    best_matches = matches.withColumn("rivals", doc_matches).filter(
        ~F.exists("rivals", is_superseded_by)
    )
    per_license = best_matches.groupBy("doc_id", "key", "license").agg(
        F.max("containment").alias("containment")
    )
    sorted_licenses = F.sort_array(F.collect_list(F.struct("license", "containment")))
    return per_license.groupBy("doc_id", "key").agg(sorted_licenses.alias("found"))
