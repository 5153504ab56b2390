"""Cluster devices by usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.functions.conditions import is_low_battery, is_on_wifi, is_unplugged
from voltmere.functions.numbers import share_of_rows
from voltmere.models.learning import feature_vector
from voltmere.workspace import materialize

# Minimum number of samples needed for a reliable estimate of a device's usage pattern.
MIN_SAMPLES = 20


def habit_features(samples: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Return each device's share of screen-on, unplugged, WiFi and low-battery samples."""
    conditions = {
        "screen_share": F.col("screen_on"),
        "unplugged_share": is_unplugged(),
        "wifi_share": is_on_wifi(),
        "low_share": is_low_battery(),
    }
    shares = (
        share_of_rows(condition).alias(name) for name, condition in conditions.items()
    )
    per_device = samples.groupBy("device_id").agg(
        F.count("*").alias("records"), *shares
    )
    return per_device.filter(F.col("records") >= min_samples).drop("records")


def cluster_habits(
    samples: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each device's usage features and k-means ``cluster_id``.

    Clusters are numbered in ascending order of their centroid's screen-on share.
    """
    habits = materialize(habit_features(samples), "habits")
    if habits.isEmpty():
        return habits.withColumn("cluster_id", F.lit(0))
    features = [F.col(name) for name in habits.columns[1:]]
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(
        habits.select(feature_vector(features))
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return habits.withColumn("cluster_id", nearest.cast("int"))
