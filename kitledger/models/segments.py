"""Customer segmentation by recency, frequency and spend (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.reports.customers import compute_buyer_totals
from kitledger.scratch import checkpoint
from kitledger.sources.datasets import read_order_lines

NUM_SEGMENTS = 5
RFM_COLUMNS = ("orders", "spend", "recency_days")
MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def assign_segments(lines: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each buyer's totals and k-means `segment`, numbered from 0 in ascending order of spend.

    Features are log-transformed, so that an outlier such as a reseller does not get its own cluster, then standardized.
    """
    buyers = compute_buyer_totals(lines)
    log_features = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in RFM_COLUMNS]
    count, *moments = buyers.agg(
        F.count("*"), *[F.array(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    if count == 0:
        return buyers.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(log_features, moments, strict=True)
    ]
    features = checkpoint(
        buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=MAX_ITERATIONS, tol=0.005).fit(
        features
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The segments were still moving after %d iterations", MAX_ITERATIONS
        )

    centroid_spend = [
        center[RFM_COLUMNS.index("spend")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        "customer_id", *RFM_COLUMNS, segment.cast("int").alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments."""
    return assign_segments(read_order_lines(spark, data_dir))
