"""Kit unit prices, estimated from order totals because the feed has no line-level prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import MODEL_CUTOFF
from kitledger.functions.dates import utc_midnight
from kitledger.functions.measures import ratio, total
from kitledger.operators.lines import distinct_lines
from kitledger.operators.skew import salted_join
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines


def _approx_median(price: Column) -> Column:
    """Approximate the median in bounded memory. It is robust to promotions and misplaced decimal points."""
    return F.percentile_approx(price, 0.5, accuracy=100)


def _build_training_items(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per kit and order before `cutoff`, with `quantity`, order value `goods` and kit count `kits`.

    Orders with no positive goods value, or with a null kit SKU on any line, carry no price information and are dropped.
    """
    items = checkpoint(
        distinct_lines(lines, "order_date", "total_product", "kit_sku", "quantity")
        .groupBy("order_id", "kit_sku")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.min(F.struct("id", "order_date", "total_product")).alias("first"),
        )
    )
    orders = items.groupBy("order_id").agg(
        F.min("first").alias("first"),
        F.count("*").alias("kits"),
        F.every(F.isnotnull("kit_sku")).alias("named"),
    )
    training_orders = orders.filter(
        F.col("named")
        & (F.col("first.total_product") > 0)
        & (F.col("first.order_date") < utc_midnight(cutoff))
    ).select(
        "order_id", F.col("first.total_product").cast("double").alias("goods"), "kits"
    )
    return checkpoint(
        salted_join(
            items.drop("first"),
            training_orders,
            "order_id",
            "inner",
            spread_by=["kit_sku"],
        )
    )


def estimate_unit_prices(lines: DataFrame, cutoff: date = MODEL_CUTOFF) -> DataFrame:
    """Estimate a `unit_price` for every kit ordered before `cutoff`.

    Single-kit orders give the price directly. For a kit that was never ordered alone, the known prices are
    subtracted from each order's value and the remainder is split evenly across the unpriced units. Orders
    in which it is the only unpriced kit take precedence.
    """
    items = _build_training_items(lines, cutoff)
    quantity = F.col("quantity")
    known_price = F.col("known_price")
    kits = checkpoint(
        items.groupBy("kit_sku").agg(
            F.count("*").alias("train_orders"),
            _approx_median(
                F.when(F.col("kits") == 1, ratio(F.col("goods"), quantity))
            ).alias("known_price"),
        )
    )
    multi_kit_items = checkpoint(
        salted_join(
            items.filter(F.col("kits") > 1),
            kits,
            "kit_sku",
            "inner",
            spread_by=["order_id"],
        )
    )
    remainder = F.max("goods") - total(quantity * known_price)
    order_remainders = multi_kit_items.groupBy("order_id").agg(
        F.count_if(known_price.isNull()).alias("unpriced"),
        ratio(remainder, F.sum(F.when(known_price.isNull(), quantity))).alias(
            "implied"
        ),
    )
    unpriced_orders = order_remainders.filter(F.col("unpriced") > 0)
    unpriced_items = salted_join(
        multi_kit_items.filter(known_price.isNull()),
        unpriced_orders,
        "order_id",
        "inner",
        spread_by=["kit_sku"],
    )
    implied = F.col("implied")
    inferred_prices = unpriced_items.groupBy("kit_sku").agg(
        F.coalesce(
            _approx_median(F.when(F.col("unpriced") == 1, implied)),
            _approx_median(implied),
        ).alias("implied")
    )
    price = F.greatest(F.coalesce(known_price, implied), F.lit(0.0))
    return kits.join(inferred_prices, "kit_sku", "left").select(
        "kit_sku", "train_orders", price.alias("unit_price")
    )


def kit_price_estimates(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Estimate each kit's unit price from order totals."""
    return estimate_unit_prices(read_order_lines(spark, data_dir), cutoff)
