"""Repeat-purchase model: the probability that a customer orders again."""

import logging
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.defaults import MODEL_CUTOFF
from kitledger.functions.dates import utc_day
from kitledger.operators.lines import stored_orders
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines

HORIZON = timedelta(days=180)
FEATURES = (
    "idle_years",
    "log_idle_days",
    "log_known_days",
    "log_orders",
    "log_recent_orders",
    "log_spend",
)
MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def build_customer_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Build customer features from orders before `as_of`, and the `bought_again` label from the following `HORIZON`."""
    age = F.datediff(F.lit(as_of), "day")
    past_age = F.when(age > 0, age)
    customers = orders.groupBy("customer_id").agg(
        F.count(past_age).alias("orders_before"),
        F.bool_or(age.between(1 - HORIZON.days, 0)).alias("bought_again"),
        (F.min(past_age) / 365).alias("idle_years"),
        F.log(F.min(past_age)).alias("log_idle_days"),
        F.log(F.max(past_age)).alias("log_known_days"),
        F.log1p(F.count(past_age)).alias("log_orders"),
        F.log1p(F.count_if(past_age <= HORIZON.days)).alias("log_recent_orders"),
        F.log1p(
            F.greatest(F.sum(F.when(age > 0, F.col("total_value"))), F.lit(0))
        ).alias("log_spend"),
    )
    return customers.filter(F.col("orders_before") > 0)


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a plain expression over the feature columns."""
    label = F.col("bought_again").cast("double").alias("label")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    training = checkpoint(assembled.select("features", label))
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=MAX_ITERATIONS).fit(
        training
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The repeat-purchase model had not converged after %d iterations",
            MAX_ITERATIONS,
        )
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    ]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(model.intercept))))


def repeat_scores(lines: DataFrame, cutoff: date = MODEL_CUTOFF) -> DataFrame:
    """Return each existing customer's probability of ordering within 180 days of `cutoff`, with the actual outcome.

    The model is trained on a customer snapshot from 180 days earlier, so its labels are known by the cutoff.
    """
    orders = stored_orders(lines, "customer_id", "order_date", "total_value")
    orders = checkpoint(
        orders.select("customer_id", utc_day("order_date").alias("day"), "total_value")
    )
    score = _fit_score_expression(
        build_customer_features(orders.filter(F.col("day") < cutoff), cutoff - HORIZON)
    )
    return build_customer_features(orders, cutoff).select(
        "customer_id", "orders_before", "bought_again", score.alias("score")
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Score each customer's probability of ordering again within 180 days."""
    return repeat_scores(read_order_lines(spark, data_dir), cutoff)
