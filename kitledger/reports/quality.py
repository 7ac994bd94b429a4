"""Data quality reports: duplicate keys, orphaned foreign keys, column profiles, total mismatches and outliers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_month
from kitledger.functions.measures import total
from kitledger.functions.text import missing_to_null
from kitledger.operators.constraints import summarize_foreign_key, find_duplicate_keys
from kitledger.operators.lines import stored_orders
from kitledger.operators.quantiles import exact_median, value_counts
from kitledger.schemas import LINE_KEY, TEXT
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_cleaned_table, read_order_lines, read_table

# The business key that should uniquely identify a row in each table.
BUSINESS_KEYS = {
    "staged_customers": ("batch_start", "cpf"),
    "staged_lines": LINE_KEY,
    "kit_sheet": ("sku",),
    "product_sheet": ("sku",),
    "wh_order_lines": LINE_KEY,
}

# The four warehouse foreign keys, plus the two that staged lines must satisfy at load time.
FOREIGN_KEYS = (
    ("wh_order_lines", "customer_id", "wh_customers", "id"),
    ("wh_order_lines", "kit_sku", "wh_kits", "sku"),
    ("wh_kits_content", "kit_sku", "wh_kits", "sku"),
    ("wh_kits_content", "product_sku", "wh_products", "sku"),
    ("staged_lines", "cpf", "wh_customers", "cpf"),
    ("staged_lines", "kit_sku", "wh_kits", "sku"),
)

OUTLIER_FACTOR = 10


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each text column: counts of nulls, null markers and distinct values, plus max length and mode."""
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    counts = (
        df.unpivot([], text_columns, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    profile = (
        counts.withColumn("value", missing_to_null(F.col("cell")))
        .groupBy("column_name")
        .agg(
            total(F.when(F.isnull("cell"), count)).alias("null_cells"),
            total(F.when(F.isnotnull("cell") & value.isNull(), count)).alias(
                "marker_cells"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(text_columns)).toDF(
        "column_name"
    )
    count_columns = ["null_cells", "marker_cells", "distinct_values", "top_count"]
    return column_names_df.join(profile, "column_name", "left").fillna(0, count_columns)


def find_total_mismatches(lines: DataFrame) -> DataFrame:
    """Return orders whose total differs by a cent or more from product subtotal plus shipping minus discount."""
    orders = stored_orders(
        lines,
        "order_date",
        "total_value",
        "total_product",
        "total_shipment",
        "coupom_value",
    )
    expected = (
        F.col("total_product") + F.col("total_shipment") - F.zeroifnull("coupom_value")
    )
    return orders.select(
        *("order_id", "order_date", "total_value"),
        expected.cast("decimal(13,2)").alias("expected"),
        (F.col("total_value") - expected).cast("decimal(13,2)").alias("difference"),
    ).filter(F.col("difference") != 0)


def find_value_outliers(lines: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return orders whose total is more than `factor` median absolute deviations (MAD) from the monthly median.

    The median and MAD are robust to outliers. Both have one row per month, so they are broadcast.
    """
    group_cols = ["order_month"]
    orders = stored_orders(lines, "order_date", "total_value")
    orders = checkpoint(
        orders.select(
            "order_id", utc_month("order_date").alias("order_month"), "total_value"
        )
    )
    histogram = value_counts(orders, group_cols, "total_value")
    medians = F.broadcast(
        checkpoint(exact_median(histogram, group_cols, "total_value", "month_median"))
    )

    abs_deviation = F.abs(F.col("total_value") - F.col("month_median"))
    deviations = histogram.join(medians, group_cols).withColumn(
        "distance", abs_deviation
    )
    monthly_mad = F.broadcast(
        exact_median(deviations, group_cols, "distance", "month_mad").filter(
            F.col("month_mad") > 0
        )
    )
    outliers = (
        orders.join(medians, group_cols)
        .join(monthly_mad, group_cols)
        .filter(abs_deviation > factor * F.col("month_mad"))
    )
    return outliers.select(
        "order_id", "order_month", "total_value", "month_median", "month_mad"
    )


def _read_normalized_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, converting null markers to null in raw tables only; in the warehouse they are literal text."""
    return (
        read_table(spark, data_dir, name)
        if name.startswith("wh_")
        else read_cleaned_table(spark, data_dir, name)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys. `versions` is 1 for exact duplicates and greater for conflicting rows."""
    reports = []
    for name, key in BUSINESS_KEYS.items():
        df = _read_normalized_table(spark, data_dir, name)
        duplicates = find_duplicate_keys(df, key, id_column=df.columns[0])
        row_key = F.concat_ws("|", *key).alias("row_key")
        reports.append(
            duplicates.select(
                F.lit(name).alias("table_name"),
                row_key,
                "copies",
                "versions",
                "first_id",
            )
        )
    return reduce(DataFrame.union, reports)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned row counts for each of the six foreign keys."""
    summaries = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        summary = summarize_foreign_key(
            _read_normalized_table(spark, data_dir, child),
            column,
            read_table(spark, data_dir, parent),
            parent_key,
        )
        summaries.append(summary.select(F.lit(f"{child}.{column}").alias("child"), "*"))
    return reduce(DataFrame.union, summaries)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the staged lines."""
    return profile_text_columns(read_table(spark, data_dir, "staged_lines"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored orders whose total does not match its component amounts."""
    return find_total_mismatches(read_order_lines(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored orders whose total is an outlier for the month, e.g. due to a misplaced decimal point."""
    return find_value_outliers(read_order_lines(spark, data_dir))
