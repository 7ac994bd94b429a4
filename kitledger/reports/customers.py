"""Customer reports: contact history, RFM scores, cohort retention, attribution and identity resolution."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import utc_day, utc_month
from kitledger.functions.measures import sum_money, ratio
from kitledger.functions.text import clean_tag, extract_digits
from kitledger.operators.constraints import validate_rows, filter_valid_rows
from kitledger.operators.customers import (
    CONTACT_COLUMNS,
    contact,
    get_first_candidate_per_window,
    extract_customer_candidates,
)
from kitledger.operators.graphs import connected_components
from kitledger.operators.lines import with_row_sequence, stored_orders
from kitledger.operators.ordered import earliest, last_non_null, with_lookbacks
from kitledger.operators.quantiles import exact_quantiles, value_counts
from kitledger.operators.skew import salted_join
from kitledger.rules import CUSTOMER_RULES
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_cleaned_table, read_order_lines, read_table

SCORE_LEVELS = 5


def build_contact_history(staged_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of contact details per CPF, versioned by batch window.

    Late-arriving batches are ordered by their start date. Rows are first deduplicated to one per CPF and batch
    window, so the number of batch windows bounds the size of each sorted partition.
    """
    candidates = get_first_candidate_per_window(
        extract_customer_candidates(
            filter_valid_rows(
                validate_rows(with_row_sequence(staged_customers), CUSTOMER_RULES)
            )
        )
    )
    cpf_window = Window.partitionBy("cpf").orderBy("batch_start")
    with_previous = candidates.withColumn("before", F.lag(contact()).over(cpf_window))
    return with_previous.filter(~contact().eqNullSafe(F.col("before"))).select(
        "cpf",
        F.row_number().over(cpf_window).alias("version"),
        *CONTACT_COLUMNS,
        F.col("batch_start").alias("valid_from"),
        F.lead("batch_start").over(cpf_window).alias("valid_to"),
    )


def compute_buyer_totals(lines: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend and recency in days relative to the latest order overall."""
    buyers = checkpoint(
        stored_orders(lines, "customer_id", "order_date", "total_value")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            sum_money("total_value").alias("spend"),
            utc_day(F.max("order_date")).alias("last_day"),
        )
    )
    latest_day = buyers.agg(F.max("last_day")).scalar()
    return buyers.withColumn("recency_days", F.datediff(latest_day, "last_day")).drop(
        "last_day"
    )


def compute_rfm_scores(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return totals for every customer, with recency, frequency and monetary scores from 1 to 5 for buyers.

    A score is 1 + floor(5 * fraction of buyers who rank strictly worse). The second term equals the number of
    quintile boundaries the buyer exceeds, so twelve exact boundaries replace three global rankings.
    """
    customer_ids = customers.select(F.col("id").alias("customer_id"))
    customer_totals = checkpoint(
        customer_ids.join(compute_buyer_totals(lines), "customer_id", "left")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("spend"),
    }

    buyer_metrics = (
        customer_totals.filter(F.isnotnull("orders"))
        .withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
    )
    quintiles = exact_quantiles(
        value_counts(buyer_metrics, ["score"], "merit"),
        ["score"],
        "merit",
        SCORE_LEVELS,
    ).collect()

    def compute_score(name: str) -> Column:
        exceeds_boundary = [
            (metrics[name] > row.merit).cast("int")
            for row in quintiles
            if row.score == name
        ]
        return reduce(add, exceeds_boundary, F.when(F.isnotnull("orders"), 1))

    return customer_totals.withColumns(
        {name: compute_score(name) for name in metrics}
    ).fillna(0, ["orders", "spend"])


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-purchase month and month offset.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    active_months = (
        stored_orders(lines, "customer_id", "order_date", "total_value")
        .groupBy("customer_id", utc_month("order_date").alias("month"))
        .agg(F.sum("total_value").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_no")
    )
    cohort_totals = active_months.groupBy("cohort_month", month_offset).agg(
        F.count("*").alias("buyers"), sum_money("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cohort_size = F.first("buyers").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "month_no",
        cohort_size.alias("cohort_size"),
        "buyers",
        ratio(F.col("buyers"), cohort_size).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def attribute_revenue(lines: DataFrame) -> DataFrame:
    """Attribute revenue to UTM sources by the order's own source, first touch and last touch as of the order."""
    utm_source = F.col("utm_source")
    orders = stored_orders(
        lines, "customer_id", "order_date", "utm_source", "total_value"
    )
    orders = orders.withColumn("utm_source", clean_tag(utm_source))
    with_prior_sources = with_lookbacks(
        orders,
        "customer_id",
        ["order_date", "order_id"],
        first_tag=earliest(utm_source),
        last_tag=last_non_null(utm_source),
    )
    source_by_model = {
        "own_revenue": utm_source,
        "first_revenue": F.coalesce("first_tag", utm_source),
        "last_revenue": F.coalesce(utm_source, "last_tag"),
    }
    attributions = with_prior_sources.withColumns(source_by_model).unpivot(
        "total_value", list(source_by_model), "model", "utm_source"
    )
    return attributions.groupBy("utm_source").agg(
        *[
            sum_money(F.when(F.col("model") == model, F.col("total_value"))).alias(
                model
            )
            for model in source_by_model
        ]
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email, phone number or CPF digits.

    To avoid a pairwise self-join, each customer is linked to the lowest customer ID sharing the identifier (its
    *anchor*). Only anchors enter the graph, so a placeholder email on a third of all customers is a single node.
    """
    match_keys = F.array(
        clean_tag("email"), extract_digits("phone"), extract_digits("cpf")
    )
    identifiers = checkpoint(
        customers.select("id", F.posexplode(match_keys).alias("kind", "value")).filter(
            F.col("value") != ""
        )
    )
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        F.min("id").alias("anchor"), F.count("*").alias("holders")
    )
    matches = salted_join(
        identifiers,
        identifier_stats.filter(F.col("holders") > 1),
        ["kind", "value"],
        "inner",
        spread_by=["id"],
    )
    customer_anchors = checkpoint(
        matches.groupBy("id").agg(
            F.min("anchor").alias("anchor"), F.collect_set("anchor").alias("anchors")
        )
    )

    edges = customer_anchors.select(
        F.explode("anchors").alias("high"), F.col("anchor").alias("low")
    )
    components = connected_components(
        edges.filter(F.col("high") > F.col("low"))
    ).withColumnRenamed("high", "anchor")
    with_component = salted_join(
        customer_anchors, components, "anchor", "left", spread_by=["id"]
    )
    members = checkpoint(
        with_component.select("id", F.coalesce("low", "anchor").alias("cluster_id"))
    )
    with_cluster_size = salted_join(
        members,
        members.groupBy("cluster_id").count(),
        "cluster_id",
        "inner",
        spread_by=["id"],
    )
    return customers.join(with_cluster_size, "id", "left").select(
        F.col("id").alias("customer_id"),
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of the contact details that the upsert overwrites, with validity periods."""
    return build_contact_history(
        read_cleaned_table(spark, data_dir, "staged_customers")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores for all customers."""
    return compute_rfm_scores(
        read_table(spark, data_dir, "wh_customers"), read_order_lines(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue for monthly cohorts of first-time buyers."""
    return compute_cohort_retention(read_order_lines(spark, data_dir))


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per marketing source under three attribution models."""
    return attribute_revenue(read_order_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of customers that are likely duplicates or members of one household."""
    return build_identity_clusters(read_table(spark, data_dir, "wh_customers"))
