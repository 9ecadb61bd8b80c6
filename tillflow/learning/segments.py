"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.functions.amounts import to_money, sum_or_zero
from tillflow.operators.pricing import compute_line_sums
from tillflow.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "n_orders", "spend")

SEED = 7


def compute_rfm_features(
    orders: DataFrame, lines: DataFrame, cutoff: Column
) -> DataFrame:
    """Compute each customer's days since last order, order count and spend from orders before `cutoff`."""
    order_totals = orders.where(col("order_date") < cutoff).join(
        compute_line_sums(lines), "order_id", "left"
    )
    return order_totals.groupBy("customer_id").agg(
        datediff(cutoff.cast("date"), F.max("order_date").cast("date")).alias(
            "recency_days"
        ),
        count("*").alias("n_orders"),
        to_money(greatest(sum_or_zero("line_sum"), lit(0))).alias("spend"),
    )


def assign_segments(rfm_df: DataFrame, n_segments: int) -> DataFrame:
    """Add `segment` using k-means on log-transformed, standardised RFM features. Constant features are set to 0."""
    rfm_df = materialize(rfm_df)
    log_features = [log1p(name) for name in RFM_FEATURES]
    stats = rfm_df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    if not any(varies for *_, varies in stats):
        return rfm_df.withColumn("segment", lit(0))

    scaled_features = [
        (x - mean) / std if varies else lit(0.0)
        for x, (mean, std, varies) in zip(log_features, stats, strict=True)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=n_segments, seed=SEED, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted from log scale back to days, orders and spend."""
    centroid = [expm1(avg(log1p(name))).alias(name) for name in RFM_FEATURES]
    return segmented_df.groupBy("segment").agg(
        count("*").alias("n_customers"), *centroid
    )
