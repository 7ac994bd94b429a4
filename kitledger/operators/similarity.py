"""Exact similarity joins that avoid an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.keys import build_key_prefilter
from kitledger.operators.ordered import row_count, with_lookbacks
from kitledger.operators.pairs import generate_pairs_within_groups
from kitledger.operators.skew import salted_join
from kitledger.scratch import checkpoint

# Edit codes for a probe relative to a reference string. A non-negative code means a substitution at that position.
EQUAL, ONE_LONGER, ONE_SHORTER = -1, -2, -3


def _generate_deletion_keys(
    df: DataFrame, when_shortened: int, when_whole: int
) -> DataFrame:
    """Generate the (edit, stem) join keys that match each (sku, form) to strings within edit distance 1."""
    form, position = F.col("form"), F.col("position")
    # Deleting any character in a run of repeats gives the same stem, so only the first emits a deletion key.
    starts_run = (position == 0) | (
        form.substr(position, F.lit(1)) != form.substr(position + 1, F.lit(1))
    )
    edits = (
        F.when(position < 0, F.array(F.lit(EQUAL), F.lit(when_whole)))
        .when(starts_run, F.array(position, F.lit(when_shortened)))
        .otherwise(F.array(position))
    )
    stem = F.when(position < 0, form).otherwise(
        F.overlay(form, F.lit(""), position + 1, 1)
    )
    positions = df.select(
        "sku",
        "form",
        F.explode(F.sequence(F.lit(-1), F.length(form) - 1)).alias("position"),
    )
    return positions.withColumn("stem", stem).select(
        "sku", "form", "stem", F.explode(edits).alias("edit")
    )


def match_within_one_edit(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the best match and match count for each probe within edit distance 1 of a `reference` row.

    Both inputs are (sku, form). Two strings are one edit apart if deleting a character from one, or the same
    position from both, makes them equal. Reference strings are aggregated per stem before the join, so
    individual pairs are never materialized.
    """
    probe_keys = checkpoint(
        _generate_deletion_keys(
            probes, when_shortened=ONE_LONGER, when_whole=ONE_SHORTER
        )
    )
    prefilter = build_key_prefilter(probe_keys, ["edit", "stem"])
    index = (
        prefilter(
            _generate_deletion_keys(
                reference, when_shortened=ONE_SHORTER, when_whole=ONE_LONGER
            )
        )
        .groupBy("edit", "stem")
        .agg(F.min("sku").alias("smallest"), F.count("*").alias("listed"))
    )
    is_equal = F.col("edit") == EQUAL
    exact_match_count = F.zeroifnull(F.sum(F.when(is_equal, F.col("listed"))))
    # An exact match also joins on each of its substitution keys, so subtract those to avoid double-counting.
    return (
        salted_join(probe_keys, index, ["edit", "stem"], "inner", spread_by=["sku"])
        .groupBy("sku", "form")
        .agg(
            F.coalesce(
                F.min(F.when(is_equal, F.col("smallest"))), F.min("smallest")
            ).alias("match_sku"),
            (exact_match_count == 0).cast("int").alias("distance"),
            (F.sum("listed") - exact_match_count * F.length("form")).alias("matches"),
        )
        .drop("form")
    )


def find_similar_kits(contents: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of kits with two or more products whose Jaccard similarity is at least `threshold`.

    Kits with identical product sets are deduplicated first, so each distinct set is compared only once.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "product_sku")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    fingerprints = contents.groupBy("kit_sku").agg(
        F.struct(F.count("*").alias("size"), *hashes).alias("set")
    )
    kits = checkpoint(fingerprints.filter(F.col("set.size") > 1))
    representatives = kits.groupBy("set").agg(F.min("kit_sku").alias("kit_sku"))
    members = salted_join(
        contents, representatives, "kit_sku", "inner", spread_by=["product_sku"]
    )
    similar_sets = _prefix_filter_join(
        checkpoint(members.select("set", "product_sku")), threshold
    )

    def with_kits(pairs: DataFrame, side: str) -> DataFrame:
        side_kits = kits.select(
            F.col("set").alias(side), F.col("kit_sku").alias(f"{side}_kit")
        )
        return salted_join(side_kits, pairs, side, "inner", spread_by=[f"{side}_kit"])

    similar_pairs = with_kits(with_kits(similar_sets, "low"), "high").select(
        F.least("low_kit", "high_kit").alias("kit_a"),
        F.greatest("low_kit", "high_kit").alias("kit_b"),
        F.col("shared").cast("int").alias("shared_products"),
        "similarity",
    )
    identical_pairs = generate_pairs_within_groups(kits, "set", "kit_sku").select(
        "low", "high", F.col("set.size").cast("int"), F.lit(1.0)
    )
    return similar_pairs.union(identical_pairs)


def _prefix_filter_join(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs (`low`, `high`) of distinct sets that meet `threshold`, by prefix filtering (Xiao et al., PPJoin).

    With products sorted by ascending frequency, the first product two sets share must leave enough products in
    both to meet the threshold. A very frequent product, such as a gift in a third of all kits, sorts last, so it
    counts toward the overlap without generating candidates.
    """

    def meets_threshold(overlap: Column, low_size: Column, high_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (low_size + high_size - overlap) * threshold.numerator
        )

    frequencies = members.groupBy("product_sku").agg(F.count("*").alias("holders"))
    with_frequencies = salted_join(
        members, frequencies, "product_sku", "inner", spread_by=["set"]
    )
    ranked = with_lookbacks(
        with_frequencies, "set", ["holders", "product_sku"], rarer=row_count()
    ).filter(F.col("holders") > 1)
    size = F.col("set.size")
    suffix_size = F.col("left")
    # The larger set's best possible match is exactly its suffix; the smaller set's match is at least its own size.
    prefixes = checkpoint(
        ranked.withColumn("left", size - F.col("rarer")).filter(
            meets_threshold(suffix_size, suffix_size, size)
        )
    )
    high_prefixes = prefixes.select(
        "product_sku", F.col("set").alias("high"), suffix_size.alias("high_left")
    )
    low_prefixes = prefixes.filter(meets_threshold(suffix_size, size, size)).select(
        "product_sku", F.col("set").alias("low"), suffix_size
    )

    sizes = F.col("low.size"), F.col("high.size")
    candidates = checkpoint(
        salted_join(
            high_prefixes, low_prefixes, "product_sku", "inner", spread_by=["high"]
        )
        .filter(
            (F.col("low") < F.col("high"))
            & meets_threshold(F.least(suffix_size, "high_left"), *sizes)
        )
        .select("low", "high")
        .distinct()
    )
    overlaps = (
        salted_join(
            candidates,
            members.withColumnRenamed("set", "low"),
            "low",
            "inner",
            spread_by=["high"],
        )
        .join(
            members.withColumnRenamed("set", "high"),
            ["high", "product_sku"],
            "left_semi",
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
    )
    similarity = F.col("shared") / (sizes[0] + sizes[1] - F.col("shared"))
    return overlaps.filter(meets_threshold(F.col("shared"), *sizes)).withColumn(
        "similarity", similarity
    )
