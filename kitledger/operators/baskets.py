"""Market basket analysis of kits. An *item* is a distinct (order_id, kit_sku); a basket is one order's items."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitledger.operators.pairs import (
    CHUNK_SIZE,
    find_large_groups,
    generate_pairs_within_groups,
)
from kitledger.operators.skew import repartition_across_tasks, salted_join
from kitledger.scratch import checkpoint, materialize

ITEM_KEY = ["order_id", "kit_sku"]
PAIR_KEY = ["kit_a", "kit_b"]


def get_basket_items(lines: DataFrame) -> DataFrame:
    return checkpoint(lines.select(*ITEM_KEY).dropna().distinct())


def count_baskets(items: DataFrame) -> int:
    return items.select("order_id").distinct().count()


def count_baskets_per_kit(items: DataFrame, min_support: int) -> DataFrame:
    return (
        items.groupBy("kit_sku")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def _count_pairs(items: DataFrame, large_baskets: DataFrame | None = None) -> DataFrame:
    pairs = generate_pairs_within_groups(items, "order_id", "kit_sku", large_baskets)
    return pairs.groupBy(F.col("low").alias("kit_a"), F.col("high").alias("kit_b")).agg(
        F.count("*").alias("together")
    )


def find_frequent_pairs(
    items: DataFrame, min_support: int, large_basket_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return all pairs (kit_a < kit_b) in at least `min_support` baskets, with their exact count in `together`.

    A wholesale basket would generate a quadratic number of pairs, nearly all of them infrequent. To avoid that,
    each kit is held out of its `min_support - 1` largest such baskets. A frequent pair is still generated from the
    smallest basket that contains it, and the held-out baskets are then added to its count by lookup.
    """
    large_baskets = find_large_groups(items, "order_id", large_basket_size)
    if large_baskets.isEmpty():
        return _count_pairs(items, large_baskets).filter(
            F.col("together") >= min_support
        )

    large_basket_items = checkpoint(
        salted_join(items, large_baskets, "order_id", "inner", spread_by=["kit_sku"])
    )
    size_rank = F.row_number().over(
        Window.partitionBy("kit_sku").orderBy(F.desc("size"), "order_id")
    )
    held_out = checkpoint(
        large_basket_items.withColumn("rank", size_rank)
        .filter(F.col("rank") < min_support)
        .select(*ITEM_KEY)
    )
    candidate_pairs = checkpoint(
        _count_pairs(checkpoint(items.join(held_out, ITEM_KEY, "left_anti")))
    )

    def find_held_out_pairs(kit_col: str, partner_col: str) -> DataFrame:
        baskets = salted_join(
            candidate_pairs,
            held_out.withColumnRenamed("kit_sku", kit_col),
            kit_col,
            "inner",
            spread_by=[partner_col],
        )
        partners = large_basket_items.withColumnRenamed("kit_sku", partner_col)
        return baskets.join(partners, ["order_id", partner_col], "left_semi").select(
            *PAIR_KEY, "order_id"
        )

    held_out_pairs = (
        find_held_out_pairs("kit_a", "kit_b")
        .union(find_held_out_pairs("kit_b", "kit_a"))
        .distinct()
    )
    counts = (
        candidate_pairs.union(held_out_pairs.select(*PAIR_KEY, F.lit(1)))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )
    return counts.filter(F.col("together") >= min_support)


def _extend_itemsets(itemsets: DataFrame, large_basket_size: int) -> DataFrame:
    """Extend each itemset by each kit in `rest`, keeping the kits after that one as the new `rest`.

    The cost is quadratic in the number of kits, so large baskets are chunked and repartitioned across all tasks.
    """
    length = F.size("rest")
    chunked = itemsets.filter(length > large_basket_size).withColumn(
        "start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(large_basket_size)))
    )
    unchunked = itemsets.filter(length <= large_basket_size).withColumn(
        "start", F.lit(0)
    )
    exploded = unchunked.unionByName(
        repartition_across_tasks(chunked, "kits", "rest", "start")
    ).select(
        "*",
        F.posexplode(F.slice("rest", F.col("start") + 1, large_basket_size)).alias(
            "index", "kit"
        ),
    )
    return exploded.select(
        F.array_append("kits", F.col("kit")).alias("kits"),
        F.slice("rest", F.col("start") + F.col("index") + 2, length).alias("rest"),
        "weight",
    )


def find_frequent_itemsets(
    items: DataFrame, min_support: int, large_basket_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return every sorted itemset `kits`, of any size, in at least `min_support` baskets, with its `baskets` count.

    Itemsets grow by one kit per iteration. A basket is represented by the frequent itemsets it contains, each with
    only the `rest` kits that extend it to another frequent itemset, and identical rows are merged with a `weight`.
    Array length therefore never exceeds the number of frequent kits, which `min_support` bounds.
    """
    frequent_kits = materialize(count_baskets_per_kit(items, min_support))
    frequent_items = salted_join(
        items, frequent_kits, "kit_sku", "left_semi", spread_by=["order_id"]
    )
    frontier = frequent_items.groupBy("order_id").agg(
        F.array().cast("array<string>").alias("kits"),
        F.sort_array(F.collect_list("kit_sku")).alias("rest"),
        F.lit(1).alias("weight"),
    )
    results = [frequent_kits.select(F.array("kit_sku").alias("kits"), "baskets")]
    while True:
        merged = (
            frontier.filter(F.size("rest") > 1)
            .groupBy("kits", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        prefixes = _extend_itemsets(materialize(merged), large_basket_size)
        candidates = prefixes.withColumn("kit", F.explode("rest"))
        counts = candidates.groupBy("kits", "kit").agg(F.sum("weight").alias("baskets"))
        frequent_itemsets = checkpoint(counts.filter(F.col("baskets") >= min_support))
        if frequent_itemsets.isEmpty():
            return reduce(DataFrame.union, results)
        results.append(
            frequent_itemsets.select(F.array_append("kits", F.col("kit")), "baskets")
        )
        extensions = frequent_itemsets.groupBy("kits").agg(
            F.collect_list("kit").alias("extensions")
        )
        frontier = salted_join(
            prefixes, extensions, "kits", "inner", spread_by=["rest"]
        ).withColumn("rest", F.sort_array(F.array_intersect("rest", "extensions")))
