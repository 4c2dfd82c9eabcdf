"""Clusters of postal codes with similar signal, GPS precision and disconnection rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import is_finite
from cellgauge.functions.text import is_disconnected
from cellgauge.operators.cleaning import deduplicate_readings
from cellgauge.workspace import materialize

FEATURES = ["avg_signal", "avg_precision", "disconnected_share"]


def area_features(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute the features of each postal code with at least ``min_readings`` complete readings."""
    complete_readings = readings.filter(
        not_null("postal_code", "signal_strength", "network_status")
        & is_finite(col("gps_precision"))
    )
    disconnected_flag = is_disconnected(col("network_status")).cast("int").alias("down")
    return (
        deduplicate_readings(
            complete_readings,
            "postal_code",
            "signal_strength",
            "gps_precision",
            disconnected_flag,
        )
        .groupBy("postal_code")
        .agg(
            avg("signal_strength").alias("avg_signal"),
            avg("gps_precision").alias("avg_precision"),
            avg("down").alias("disconnected_share"),
            count("*").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_areas(
    readings: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each postal code a ``cluster_id`` by k-means on its standardized features.

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    areas = materialize(area_features(readings))
    if areas.isEmpty():
        return areas.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(areas)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled_vectors = scaler.transform(vectors)
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=0.01, solver="row", predictionCol="cluster_id"
    )
    models = [kmeans.setSeed(seed).fit(scaled_vectors) for seed in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_vectors).select(*areas.columns, "cluster_id")
