"""K-means customer segmentation by recency, order count and lifetime value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY
from martwright.learning.fitting import bin_value, materialize_sorted
from martwright.shop.marts import read_customers
from martwright.sources.scratch import materialize

# Bin width, in standard deviations, applied to the features before fitting centroids.
_GRID_STEP = 0.1

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_RESTARTS = 3


def customer_segments(
    spark: SparkSession, source: str, as_of: date = date(2024, 7, 1), segments: int = 5
) -> DataFrame:
    """Assign each customer with orders to a segment, numbered by ascending lifetime value."""
    customers = materialize(
        read_customers(spark, source)
        .filter("most_recent_order IS NOT NULL")
        .select(
            "customer_id",
            F.datediff(F.lit(as_of), "most_recent_order").alias("recency_days"),
            "number_of_orders",
            F.greatest("customer_lifetime_value", F.lit(0))
            .cast(MONEY)
            .alias("lifetime_value"),
        )
    )
    features = _standardize(
        customers,
        [F.col("recency_days"), F.log1p("number_of_orders"), F.log1p("lifetime_value")],
    )
    centroids = sorted(
        _fit_centroids(customers, features, segments), key=lambda centroid: centroid[-1]
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit standard deviation. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(df: DataFrame, features: list[Column], k: int) -> list[list[float]]:
    cell = F.array(*(bin_value(feature, _GRID_STEP) for feature in features)).alias(
        "cell"
    )
    cells = materialize_sorted(df.groupBy(cell).count())
    first_cells = [row.cell for row in cells.take(k + 1)]
    if len(first_cells) <= k:
        # With at most k cells, skip fitting and use each cell as a centroid.
        return first_cells or [[0.0] * len(features)]
    train_df = cells.select(array_to_vector(F.col("cell")).alias("features"), "count")
    kmeans = KMeans(k=k, weightCol="count")
    models = [kmeans.setSeed(seed).fit(train_df) for seed in range(_NUM_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
