"""Customer segmentation by order count, mean quantity and mean unit price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sales.orders import UNKNOWN_CUSTOMER_ID
from tallyhouse.scratch import materialize

SEGMENT_COUNT = 5


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute the order count, mean quantity and mean unit price for each known customer."""
    return (
        orders.filter(F.col("customer_id") != UNKNOWN_CUSTOMER_ID)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("quantity").alias("mean_quantity"),
            (F.sum("unit_price").cast("double") / F.count("*")).alias("mean_price"),
        )
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in features
        ]
    ).first()
    return [
        (x - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(features, stats)
    ]


def segment_customers(
    orders: DataFrame, k: int = SEGMENT_COUNT, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means, returning their features and a ``segment`` from 1 to ``k``.

    The order count is log-transformed so that a shared guest account does not form its own
    cluster.
    """
    features_df = materialize(build_customer_features(orders))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(1))
    features = [F.log("order_count"), F.col("mean_quantity"), F.col("mean_price")]
    scaled_features = F.array(_standardize_features(features_df, features))
    vectors_df = features_df.withColumn("features", array_to_vector(scaled_features))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, solver="row").fit(vectors_df)
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(vectors_df).select(*features_df.columns, segment)
