"""Market basket analysis to find candidates for new kit bundles. Quantities and duplicate lines are ignored."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.operators.baskets import (
    count_baskets,
    get_basket_items,
    count_baskets_per_kit,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from kitledger.operators.skew import salted_join
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines

PAIR_MIN_BASKETS = 3
SET_MIN_BASKETS = 10
SET_SUPPORT_DENOMINATOR = 2_000


def compute_pair_affinity(
    lines: DataFrame, min_baskets: int = PAIR_MIN_BASKETS
) -> DataFrame:
    """Return kit pairs that co-occur in at least `min_baskets` orders, with confidence in both directions and lift."""
    items = get_basket_items(lines)
    kit_counts = checkpoint(count_baskets_per_kit(items, min_baskets))
    pairs = pair_counts = checkpoint(find_frequent_pairs(items, min_baskets))
    for kit_col, other_col in (("kit_a", "kit_b"), ("kit_b", "kit_a")):
        basket_counts = kit_counts.select(
            F.col("kit_sku").alias(kit_col), F.col("baskets").alias(f"with_{kit_col}")
        )
        pair_counts = salted_join(
            pair_counts,
            basket_counts,
            kit_col,
            "inner",
            spread_by=[other_col],
            sample_from=pairs,
        )
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("together", "with_kit_a", "with_kit_b")
    )
    return pair_counts.select(
        *("kit_a", "kit_b", "together"),
        (count_ab / count_a).alias("confidence_a"),
        (count_ab / count_b).alias("confidence_b"),
        (count_ab * count_baskets(items) / (count_a * count_b)).alias("lift"),
    )


def kit_sets(
    lines: DataFrame,
    min_baskets: int = SET_MIN_BASKETS,
    support_denominator: int = SET_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return kit itemsets that occur in at least `min_baskets` orders and have support >= 1 / `support_denominator`."""
    items = get_basket_items(lines)
    total_baskets = count_baskets(items)
    return find_frequent_itemsets(
        items, max(min_baskets, math.ceil(total_baskets / support_denominator))
    ).select(
        F.array_join("kits", ",").alias("kit_set"),
        F.size("kits").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def kit_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of kits bought together, with confidence and lift."""
    return compute_pair_affinity(read_order_lines(spark, data_dir))


def frequent_kit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of kits, of any size, that are frequently ordered together."""
    return kit_sets(read_order_lines(spark, data_dir))
