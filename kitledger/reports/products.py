"""Product reports: demand, revenue allocation, repurchase intervals, top kits and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day, utc_month, utc_year
from kitledger.functions.measures import ratio
from kitledger.functions.text import clean_code
from kitledger.operators.lines import distinct_lines
from kitledger.operators.ordered import with_running_total
from kitledger.operators.products import (
    SALT_COLUMN,
    expand_sales_to_products,
    repartition_by_product,
    compute_product_salt_counts,
)
from kitledger.operators.skew import (
    repartition_across_tasks,
    salted_join,
    split_by_hot_keys,
)
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines, read_table

TOP_N = 5
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def _compute_unit_demand(lines: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand deduplicated lines into units with product, month and order. Hot-key orders are pre-aggregated."""
    group_cols = ["product_sku", "order_month", "order_id"]

    def expand_to_units(df: DataFrame) -> DataFrame:
        sales = distinct_lines(df, "order_month", "kit_sku", "quantity")
        return expand_sales_to_products(sales, contents, stored_lines=lines).select(
            *group_cols, "units"
        )

    keyed_lines = lines.filter(F.isnotnull("order_id")).withColumn(
        "order_month", utc_month("order_date")
    )
    regular_lines, hot_lines = split_by_hot_keys(keyed_lines, "order_id")
    hot_units = (
        expand_to_units(hot_lines)
        .groupBy(*group_cols)
        .agg(F.sum("units").alias("units"))
    )
    # Duplicates are rare, so shuffling raw lines moves less data than shuffling partial deduplication aggregates.
    return expand_to_units(
        repartition_across_tasks(regular_lines, "order_id")
    ).unionByName(hot_units)


def compute_monthly_demand(
    lines: DataFrame, contents: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute units and distinct orders per month and product. Kits without contents count under a null product.

    Each order maps to a single salt per product, so the per-salt order counts sum to the exact total.
    """
    group_cols = ["product_sku", "order_month", SALT_COLUMN]
    salt_count = compute_product_salt_counts(lines, contents)
    total_units = F.sum("units").alias("units")
    salted_demand = repartition_by_product(
        _compute_unit_demand(lines, contents), salt_count, spread_by="order_id"
    )
    # dense_rank needs one sort, whereas a distinct count would hold all of a task's rows in two hash tables.
    ranked = salted_demand.withColumn(
        "order_no",
        F.dense_rank().over(Window.partitionBy(*group_cols).orderBy("order_id")),
    )
    partial_totals = ranked.groupBy(*group_cols).agg(
        total_units, F.max("order_no").alias("orders")
    )

    # Replicate product names across salts so that one shuffle serves both the final aggregation and the join.
    monthly_groups = repartition_by_product(
        partial_totals, salt_count, spread_by="order_month"
    ).groupBy(*group_cols)
    demand = monthly_groups.agg(total_units, F.sum("orders").alias("orders"))
    product_names = products.select(
        F.col("sku").alias("product_sku"), F.col("name").alias("product_name")
    )
    salted_names = product_names.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    with_names = demand.join(salted_names, ["product_sku", SALT_COLUMN], "left")
    return with_names.select(
        "order_month", "product_sku", "product_name", "units", "orders"
    )


def allocate_revenue(lines: DataFrame, contents: DataFrame) -> DataFrame:
    """Allocate each order's product subtotal evenly across its product units, then sum by product.

    An order's unit count needs only the sizes of its kits. Sales are therefore aggregated by kit before being
    expanded into products, which avoids materializing a row per order and product.
    """
    kit_sizes = contents.groupBy("kit_sku").agg(F.sum("quantity").alias("kit_size"))
    sales = distinct_lines(lines, "kit_sku", "quantity", "total_product").drop(
        "item_pos"
    )
    sales = checkpoint(
        salted_join(
            sales, kit_sizes, "kit_sku", "left", spread_by=["id"], sample_from=lines
        )
    )
    order_units = F.sum(F.col("quantity") * F.coalesce("kit_size", F.lit(1)))
    unit_values = sales.groupBy("order_id").agg(
        F.zeroifnull(ratio(F.min_by("total_product", "id"), order_units)).alias(
            "unit_value"
        )
    )
    kit_totals = (
        salted_join(sales, unit_values, "order_id", "inner", spread_by=["id"])
        .groupBy("kit_sku")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("quantity") * F.col("unit_value")).alias("value"),
        )
    )
    product_groups = expand_sales_to_products(kit_totals, contents).groupBy(
        "product_sku"
    )
    return product_groups.agg(
        F.sum("units").alias("units"),
        F.sum(F.col("value") * F.col("per_kit")).alias("revenue"),
    )


def rank_top_kits(lines: DataFrame, kits: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the `top_n` kits by units sold per year and delivery state, breaking ties by ascending SKU."""
    sales = distinct_lines(
        lines, "order_date", "delivery_state", "kit_sku", "quantity"
    ).filter(F.isnotnull("kit_sku"))
    kit_units = sales.groupBy(
        utc_year("order_date").alias("order_year"),
        clean_code("delivery_state").alias("delivery_state"),
        "kit_sku",
    ).agg(F.sum("quantity").alias("units"))
    # Spark applies the row_number limit in each task before the shuffle, so large states do not cause skew.
    rank_window = Window.partitionBy("order_year", "delivery_state").orderBy(
        F.desc("units"), "kit_sku"
    )
    top_kits = kit_units.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    with_names = top_kits.join(
        kits.select(F.col("sku").alias("kit_sku"), F.col("name").alias("kit_name")),
        "kit_sku",
        "left",
    )
    return with_names.select(
        "order_year", "delivery_state", "place", "kit_sku", "kit_name", "units"
    )


def compute_repurchase_intervals(lines: DataFrame, contents: DataFrame) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases of each product, across all kits.

    One shuffle by product serves both deduplicating purchase days and computing the gaps. Hot-key customers are
    deduplicated before that shuffle, so the number of calendar days bounds both their rows per product and the
    distinct gap values that the median has to count.
    """
    sales = lines.select(
        "id", "customer_id", "kit_sku", utc_day("order_date").alias("day")
    )
    product_sales = salted_join(sales, contents, "kit_sku", "inner", spread_by=["id"])
    regular_sales, hot_sales = split_by_hot_keys(
        product_sales.select("customer_id", "product_sku", "day"),
        "customer_id",
        sample_from=lines,
    )
    salt_count = compute_product_salt_counts(lines, contents)
    purchases = repartition_by_product(
        regular_sales.unionByName(hot_sales.distinct()),
        salt_count,
        spread_by="customer_id",
    )
    purchase_window = Window.partitionBy(
        "product_sku", "customer_id", SALT_COLUMN
    ).orderBy("day")
    gaps = purchases.withColumns(
        {
            "first_of_day": F.row_number().over(purchase_window)
            == F.rank().over(purchase_window),
            "purchase": F.dense_rank().over(purchase_window),
            "gap": F.datediff("day", F.lag("day").over(purchase_window)),
        }
    ).filter("first_of_day")
    return gaps.groupBy("product_sku").agg(
        F.count_if(F.col("purchase") == 1).alias("buyers"),
        F.count_if(F.col("purchase") == 2).alias("repeat_buyers"),
        F.count("gap").alias("gaps"),
        F.avg("gap").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)")
        .cast("int")
        .alias("median_days"),
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Classify kits by cumulative share of units sold: A until 80% is reached, B until 95%, then C."""
    sales = distinct_lines(lines, "kit_sku", "quantity").filter(
        F.isnotnull("kit_sku") & (F.col("quantity") > 0)
    )
    kit_units = sales.groupBy("kit_sku").agg(F.sum("quantity").alias("units"))
    ranked = with_running_total(kit_units, [F.desc("units"), "kit_sku"], "units")
    preceding_units = F.col("running_total") - F.col("units")
    grand_total = F.col("grand_total")
    abc_class = (
        F.when(preceding_units * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_units * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = ratio(F.col("running_total"), grand_total)
    return ranked.select(
        "kit_sku",
        "units",
        "place",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def monthly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly demand for each unit product."""
    contents = read_table(spark, data_dir, "wh_kits_content")
    products = read_table(spark, data_dir, "wh_products")
    return compute_monthly_demand(read_order_lines(spark, data_dir), contents, products)


def product_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per unit product, allocated from order subtotals because lines have no price."""
    return allocate_revenue(
        read_order_lines(spark, data_dir),
        read_table(spark, data_dir, "wh_kits_content"),
    )


def top_kits_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling kits per delivery state and year."""
    return rank_top_kits(
        read_order_lines(spark, data_dir), read_table(spark, data_dir, "wh_kits")
    )


def product_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between repeat purchases of each unit product."""
    return compute_repurchase_intervals(
        read_order_lines(spark, data_dir),
        read_table(spark, data_dir, "wh_kits_content"),
    )


def kit_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ABC class of each kit, for inventory planning."""
    return assign_abc_classes(read_order_lines(spark, data_dir))
