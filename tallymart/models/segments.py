"""Segment senders by payment behavior using k-means on four standardized features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tallymart.models.training import repartition_deterministically
from tallymart.operators.payments import (
    RECEIVER,
    SENDER,
    filter_payments,
    filter_has_timestamp,
)
from tallymart.runtime import materialize

FEATURES = ["log_rows", "log_receivers", "mean_log_amount", "night_share"]
NIGHT_END_HOUR = 6

# Floating-point sums vary slightly between runs, so round them to keep clustering deterministic.
_ROUNDING_DIGITS = 6
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def build_sender_features(transactions: DataFrame) -> DataFrame:
    """Compute each sender's log payment count, log distinct receiver count, mean log amount and night payment share."""
    payments = filter_has_timestamp(filter_payments(transactions)).filter(
        isnotnull("amount")
    )
    return payments.groupBy(col(SENDER).alias("account_number")).agg(
        log(count("*")).alias("log_rows"),
        log(count_distinct(RECEIVER)).alias("log_receivers"),
        avg(log1p(F.abs(col("amount").cast("double")))).alias("mean_log_amount"),
        avg((hour("transaction_dt") < NIGHT_END_HOUR).cast("int")).alias("night_share"),
    )


def segment_senders(
    transactions: DataFrame, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return the output of ``build_sender_features`` with a ``segment`` column, numbered from least to most active."""
    sender_features = materialize(build_sender_features(transactions))
    stddevs = sender_features.agg(*(stddev_pop(name) for name in FEATURES)).first()
    scaled_cols = [
        F.round(col(name) / float(f"{stddev:.{_ROUNDING_DIGITS}e}"), _ROUNDING_DIGITS)
        for name, stddev in zip(FEATURES, stddevs)
        if stddev and stddev > _CONSTANT_FEATURE_THRESHOLD
    ]
    if not scaled_cols:
        return sender_features.withColumn("segment", lit(0))
    points = sender_features.withColumn("point", array(*scaled_cols))
    feature_vector = array_to_vector(col("point")).alias("features")
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(
        repartition_deterministically(points.select("account_number", "point")).select(
            feature_vector
        )
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    predictions = model.transform(points.select("*", feature_vector))
    return predictions.select(
        *sender_features.columns, get(cluster_to_segment, "prediction").alias("segment")
    )
