"""Revenue reports by day, UTM tag, coupon, payment method and state.

Order-level amounts repeat on every line, so each report counts an order once, using its first stored line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day, utc_month, utc_year
from kitledger.functions.measures import sum_money, ratio, total
from kitledger.functions.text import clean_code, clean_tag
from kitledger.operators.keys import join_null_safe
from kitledger.operators.lines import stored_orders
from kitledger.operators.quantiles import exact_median, value_counts
from kitledger.operators.skew import repartition_across_tasks, split_by_hot_keys
from kitledger.schemas import MONEY_TOTAL, ORDER_MONEY_COLUMNS
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines

UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign")
TRAILING_DAYS = 7


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    header = F.struct(
        "order_date", "customer_id", "payment_method", *ORDER_MONEY_COLUMNS
    ).alias("header")
    amounts = F.struct(*ORDER_MONEY_COLUMNS)
    deduplicated_lines = lines.groupBy("order_id", "item_pos").agg(
        F.min_by(F.struct("id", header, "kit_sku", "quantity"), "id").alias("first"),
        F.min(amounts).alias("least"),
        F.max(amounts).alias("most"),
    )
    # Flatten first: a distinct count on a nested field would add an extra sort.
    flattened = deduplicated_lines.select("order_id", "first.*", "least", "most")
    orders = flattened.groupBy("order_id").agg(
        F.min_by("header", "id").alias("header"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("kit_sku").alias("kits"),
        (F.min("least") != F.max("most")).alias("conflicting"),
    )
    return orders.select(
        "order_id", "header.*", "lines", "units", "kits", "conflicting"
    )


def build_order_headers(lines: DataFrame) -> DataFrame:
    """Return one row per order with its amounts and its deduplicated line, unit and kit counts.

    An order is `conflicting` if its stored lines, including reloaded duplicates, differ in any money column.

    A single shuffle on `order_id` serves the aggregations by position, kit and order. Hot keys (orders too large
    for one task) instead shuffle for each aggregation, which distributes their lines and uses partial aggregation.
    """
    regular_lines, hot_lines = split_by_hot_keys(
        lines.filter(F.isnotnull("order_id")), "order_id"
    )
    return _aggregate_orders(
        repartition_across_tasks(regular_lines, "order_id")
    ).unionByName(_aggregate_orders(hot_lines))


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue for every day from the first order to the last."""
    orders = stored_orders(
        lines,
        "order_date",
        "customer_id",
        "total_value",
        "total_shipment",
        "coupom_value",
    )
    daily_totals = checkpoint(
        orders.groupBy(utc_day("order_date").alias("order_day")).agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_money("total_value").alias("revenue"),
            sum_money("total_shipment").alias("shipping"),
            sum_money("coupom_value").alias("discount"),
        )
    )
    calendar = daily_totals.select(
        F.explode(F.sequence(F.min("order_day"), F.max("order_day"))).alias("order_day")
    )
    window_end_day = F.explode(
        F.sequence("order_day", F.date_add("order_day", TRAILING_DAYS - 1))
    )
    trailing_groups = daily_totals.select(
        window_end_day.alias("order_day"), "revenue"
    ).groupBy("order_day")
    month_to_date = Window.partitionBy(F.trunc("order_day", "month")).orderBy(
        "order_day"
    )
    return (
        calendar.join(daily_totals, "order_day", "left")
        .join(
            trailing_groups.agg(sum_money("revenue").alias("revenue_7d")),
            "order_day",
            "left",
        )
        .fillna(0)
        .withColumn(
            "revenue_mtd", F.sum("revenue").over(month_to_date).cast(MONEY_TOTAL)
        )
    )


def compute_utm_rollup(lines: DataFrame) -> DataFrame:
    """Roll up orders, buyers and revenue by UTM source, medium and campaign, with subtotals.

    Null is a valid tag value, so only `depth` distinguishes a subtotal from untagged orders.
    """
    orders = stored_orders(lines, "customer_id", "total_value", *UTM_COLUMNS)
    cleaned_orders = orders.withColumns({name: clean_tag(name) for name in UTM_COLUMNS})
    rolled_up = cleaned_orders.rollup(*UTM_COLUMNS).agg(
        (len(UTM_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        sum_money("total_value").alias("revenue"),
    )
    return rolled_up.select("depth", *UTM_COLUMNS, "orders", "buyers", "revenue")


def compute_coupon_revenue(lines: DataFrame) -> DataFrame:
    """Compute each coupon's usage, discount and revenue, and how many customers used it on their first order."""
    orders = stored_orders(
        lines,
        "order_date",
        "customer_id",
        "coupom_code",
        "coupom_value",
        "total_value",
        "total_product",
    )
    per_buyer = checkpoint(
        orders.groupBy(clean_code("coupom_code").alias("coupon"), "customer_id").agg(
            F.count("*").alias("orders"),
            F.min(F.struct("order_date", "order_id")).alias("earliest"),
            *[
                F.sum(name).alias(name)
                for name in ("coupom_value", "total_value", "total_product")
            ],
        )
    )
    first_order_coupons = per_buyer.groupBy("customer_id").agg(
        F.min_by("coupon", "earliest").alias("coupon")
    )
    combined = per_buyer.unionByName(
        first_order_coupons.withColumn("is_entry", F.lit(True)),
        allowMissingColumns=True,
    )
    return combined.groupBy("coupon").agg(
        F.sum("orders").alias("orders"),
        F.count("orders").alias("buyers"),
        F.count("is_entry").alias("first_orders"),
        sum_money("coupom_value").alias("discount"),
        sum_money("total_value").alias("revenue"),
        ratio(total("coupom_value"), F.sum("total_product")).alias("discount_rate"),
    )


def summarize_monthly_payments(lines: DataFrame) -> DataFrame:
    """Summarize orders by installment plan, surcharges and monthly revenue share per month and payment method."""
    installments = F.col("transaction_installments")
    orders = stored_orders(
        lines,
        "order_date",
        "payment_method",
        "transaction_installments",
        "total_value",
        "transaction_value",
    )
    method_totals = orders.groupBy(
        utc_month("order_date").alias("order_month"), "payment_method"
    ).agg(
        F.count_if(installments == 1).alias("at_once"),
        F.count_if(installments.between(2, 6)).alias("up_to_six"),
        F.count_if(installments > 6).alias("over_six"),
        F.count_if(F.zeroifnull(installments) < 1).alias("unstated"),
        sum_money("total_value").alias("revenue"),
        sum_money(F.col("transaction_value") - F.col("total_value")).alias("surcharge"),
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("order_month"))
    return method_totals.withColumn(
        "revenue_share", ratio(F.col("revenue"), month_revenue)
    )


def summarize_state_shipping(lines: DataFrame) -> DataFrame:
    """Summarize free-shipping orders, median paid shipping and shipping-to-product value ratio per year and state."""
    group_keys = ["order_year", "delivery_state"]
    orders = stored_orders(
        lines, "order_date", "delivery_state", "total_shipment", "total_product"
    ).withColumns(
        {
            "order_year": utc_year("order_date"),
            "delivery_state": clean_code("delivery_state"),
        }
    )
    charge = F.col("total_shipment")
    order_count = F.col("n")
    charge_counts = value_counts(
        orders, group_keys, "total_shipment", F.sum("total_product").alias("goods")
    )
    state_totals = charge_counts.groupBy(*group_keys).agg(
        F.sum(order_count).alias("orders"),
        total(F.when(charge == 0, order_count)).alias("free_orders"),
        sum_money(charge * order_count).alias("shipping"),
        F.sum("goods").alias("goods"),
    )
    medians = exact_median(
        charge_counts.filter(charge > 0), group_keys, "total_shipment", "median_charge"
    )
    summary = join_null_safe(state_totals, medians, group_keys, "left")
    return summary.withColumn(
        "shipping_ratio", ratio(F.col("shipping"), F.col("goods"))
    ).drop("goods")


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table aggregated to one row per order."""
    return build_order_headers(read_order_lines(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and revenue for every calendar day."""
    return compute_daily_revenue(read_order_lines(spark, data_dir))


def utm_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue rolled up by UTM source, medium and campaign."""
    return compute_utm_rollup(read_order_lines(spark, data_dir))


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, discount and revenue per coupon."""
    return compute_coupon_revenue(read_order_lines(spark, data_dir))


def payment_installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of orders by payment method and installment plan."""
    return summarize_monthly_payments(read_order_lines(spark, data_dir))


def state_shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping charges by delivery state and year."""
    return summarize_state_shipping(read_order_lines(spark, data_dir))
