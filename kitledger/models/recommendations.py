"""Kit recommendations from a Markov chain over the order in which customers first bought their kits.

Every transition between a customer's consecutive purchases is counted, in both directions and for histories of any
length. The only pruning is lossless: for a customer who has bought n kits, the best `top_k` new kits are always
within the first n + `top_k` entries of any ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.defaults import MODEL_CUTOFF
from kitledger.functions.dates import utc_midnight
from kitledger.operators.ordered import (
    last_non_null,
    row_count,
    with_lookbacks,
    with_row_numbers,
)
from kitledger.operators.skew import repartition_across_tasks, salted_join
from kitledger.scratch import checkpoint, materialize
from kitledger.sources.datasets import read_order_lines

PLACES = 10

# Kits are keyed by popularity rank, `kit`, which is cheaper to shuffle than a SKU and doubles as the tie-breaker.
PURCHASE = ["customer_id", "kit"]

# Smoothing prior: pseudo-transitions per kit, distributed by overall popularity, to avoid overfitting to a few buyers.
PRIOR_STEPS = 30

# Up to this many purchased kits, a customer's candidates fit in one row. Affects work distribution, never results.
SHORT_HISTORY = 128


def compute_transitions(
    purchases: DataFrame, kits: DataFrame, purchase_count: int
) -> DataFrame:
    """Return each observed `kit` to `neighbour` transition with probability `weight` and 0-based rank `likelier`."""
    transitions = purchases.filter(F.isnotnull("previous"))
    bidirectional = transitions.selectExpr(
        "stack(2, kit, previous, previous, kit) AS (kit, neighbour)"
    )
    counts = materialize(bidirectional.groupBy("kit", "neighbour").count())
    totals = counts.groupBy("kit").agg(F.sum("count").alias("steps"))
    popularity = kits.select(F.col("kit").alias("neighbour"), "buyers")
    joined = salted_join(counts, totals, "kit", "inner", spread_by=["neighbour"])
    joined = salted_join(
        joined, popularity, "neighbour", "inner", spread_by=["kit"], sample_from=counts
    )
    weight = (F.col("count") + PRIOR_STEPS * F.col("buyers") / purchase_count) / (
        F.col("steps") + PRIOR_STEPS
    )
    weighted = joined.select("kit", "neighbour", weight.alias("weight"))
    return with_lookbacks(
        weighted, "kit", [F.desc("weight"), "neighbour"], likelier=row_count()
    )


def _paginate_neighbours(transitions: DataFrame, top_k: int) -> DataFrame:
    """Split each kit's ranking into pages of 2 * `top_k` `neighbours` and `weights`, with page offset `likelier`."""
    transition = F.struct(
        "likelier", F.col("neighbour").cast("int").alias("neighbour"), "weight"
    )
    pages = transitions.groupBy("kit", F.floor(F.col("likelier") / (2 * top_k))).agg(
        F.min("likelier").alias("likelier"),
        F.sort_array(F.collect_list(transition)).alias("steps"),
    )
    return pages.selectExpr(
        "kit", "likelier", "steps.neighbour AS neighbours", "steps.weight AS weights"
    )


def _join_neighbour_pages(
    purchases: DataFrame, pages: DataFrame, top_k: int
) -> DataFrame:
    """Join each purchase to the pages of its kit's top `needed` transitions, or to empty arrays if there are none.

    The join key includes a rank bucket that doubles in width, so a best-seller's many buyers are not joined to
    its long tail of neighbours.
    """

    def rank_bucket(rank: Column) -> Column:
        return F.length(F.bin(F.floor(rank / (2 * top_k)) + 1))

    buckets = F.explode(F.sequence(F.lit(1), rank_bucket(F.col("needed") - 1)))
    bucketed_purchases = purchases.select(*PURCHASE, "needed", buckets.alias("band"))
    bucketed_pages = pages.withColumn("band", rank_bucket(F.col("likelier")))
    joined = salted_join(
        bucketed_purchases,
        bucketed_pages,
        ["kit", "band"],
        "left",
        spread_by=["customer_id"],
    )
    limit = (F.col("needed") - F.col("likelier")).cast("int")
    return joined.filter((F.col("band") == 1) | (limit > 0)).select(
        *PURCHASE,
        *[
            F.coalesce(F.slice(name, 1, limit), F.array()).alias(name)
            for name in ("neighbours", "weights")
        ]
    )


def _get_best_seller_candidates(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the n + `top_k` most popular kits for a customer with n kits. Each purchase emits part of that range."""
    last_rank = F.col("earlier") + top_k + 1
    candidate = F.explode(
        F.sequence(F.when(F.col("earlier") == 0, 1).otherwise(last_rank), last_rank)
    )
    return purchases.select(
        "customer_id", candidate.alias("kit"), F.lit(0.0).alias("score")
    )


def _rank_short_histories(
    purchases: DataFrame, pages: DataFrame, top_k: int
) -> DataFrame:
    """Rank the top new kits for short histories. Whole pages are shuffled once and merged in one row per customer."""
    # A customer's pages come from different tasks, so partial aggregation before the shuffle would only add a sort.
    customer_pages = (
        repartition_across_tasks(
            _join_neighbour_pages(purchases, pages, top_k), "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            F.collect_set("kit").alias("bought"),
            F.collect_list(F.struct("neighbours", "weights")).alias("pages"),
        )
    )
    candidates = F.zip_with(
        F.flatten("pages.weights"),
        F.flatten("pages.neighbours"),
        lambda weight, kit: F.struct(
            (-weight).alias("negated_score"), kit.cast("bigint").alias("kit")
        ),
    )
    sorted_candidates = customer_pages.select(
        "customer_id", "bought", F.sort_array(candidates).alias("offers")
    ).selectExpr(
        "customer_id",
        "bought",
        "offers.kit AS kits",
        "offers.negated_score AS negated_scores",
    )
    best_sellers = F.sequence(F.lit(1).cast("bigint"), F.size("bought") + top_k)
    # For a duplicate candidate, both array_except and array_position use the first (highest-scoring) occurrence.
    top_kits = F.slice(
        F.array_except(F.concat("kits", best_sellers), "bought"), 1, top_k
    )
    exploded = sorted_candidates.select(
        "customer_id",
        "kits",
        "negated_scores",
        F.posexplode(top_kits).alias("better", "kit"),
    )
    score = -F.get(
        "negated_scores", F.array_position("kits", F.col("kit")).cast("int") - 1
    )
    return exploded.select(
        *PURCHASE,
        F.zeroifnull(score).alias("score"),
        (F.col("better") + 1).alias("place")
    )


def _rank_long_histories(
    purchases: DataFrame, pages: DataFrame, top_k: int
) -> DataFrame:
    """Rank the top new kits for long histories, with one row per candidate to spread a customer across all tasks."""
    scored_neighbours = F.arrays_zip(
        F.col("neighbours").alias("kit"), F.col("weights").alias("score")
    )
    candidates = _join_neighbour_pages(purchases, pages, top_k).select(
        "customer_id", F.inline(scored_neighbours)
    )
    # Union the purchases in with a null score to exclude already-bought kits without an anti join.
    scores = (
        candidates.union(_get_best_seller_candidates(purchases, top_k))
        .unionByName(purchases.select(*PURCHASE), allowMissingColumns=True)
        .groupBy(*PURCHASE)
        .agg(
            F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
        )
    )
    # Spark applies this limit in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "kit")
    )
    return (
        scores.filter("is_new")
        .select(*PURCHASE, "score", rank.alias("place"))
        .filter(F.col("place") <= top_k)
    )


def recommend(
    lines: DataFrame, cutoff: date = MODEL_CUTOFF, top_k: int = PLACES
) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased kits for each customer who ordered before `cutoff`.

    A kit's score is the highest transition probability to it from any of the customer's kits, or 0 if no such
    transition was observed. Ties go to the kit with more buyers.
    """
    training_lines = lines.filter(
        (F.col("order_date") < utc_midnight(cutoff)) & F.isnotnull("kit_sku")
    )
    first_purchase_aggs = [
        F.min("order_date").alias("first_date"),
        F.min("id").alias("first_line"),
    ]
    first_purchases = checkpoint(
        training_lines.groupBy("customer_id", "kit_sku").agg(*first_purchase_aggs)
    )
    buyer_counts = first_purchases.groupBy("kit_sku").agg(F.count("*").alias("buyers"))
    kits = materialize(
        with_row_numbers(buyer_counts, [F.desc("buyers"), "kit_sku"], "kit")
    )
    indexed = salted_join(
        first_purchases, kits, "kit_sku", "inner", spread_by=["customer_id"]
    ).drop("kit_sku", "buyers")
    purchases = materialize(
        with_lookbacks(
            indexed,
            "customer_id",
            ["first_date", "first_line"],
            previous=last_non_null(F.col("kit")),
            earlier=row_count(),
        ).drop("first_date", "first_line")
    )

    pages = materialize(
        _paginate_neighbours(
            compute_transitions(purchases, kits, max(purchases.count(), 1)), top_k
        )
    )
    candidate_limits = purchases.groupBy("customer_id").agg(
        (F.count("*") + top_k).alias("needed")
    )
    histories = materialize(
        salted_join(
            purchases.drop("previous"),
            candidate_limits,
            "customer_id",
            "left",
            spread_by=["kit"],
        )
    )
    is_short = (F.col("needed") <= SHORT_HISTORY + top_k).eqNullSafe(True)
    short_histories = histories.filter(is_short)
    long_histories = histories.filter(~is_short)
    ranked = materialize(
        _rank_short_histories(short_histories, pages, top_k).unionByName(
            _rank_long_histories(long_histories, pages, top_k)
        )
    )
    recommendations = salted_join(
        ranked, kits, "kit", "inner", spread_by=["customer_id"]
    )
    return recommendations.select("customer_id", "place", "kit_sku", "score")


def kit_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten kits to each customer that they have not bought yet."""
    return recommend(read_order_lines(spark, data_dir), cutoff)
