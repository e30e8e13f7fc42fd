"""Traveller segmentation by flight count, mean price and mean distance."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import materialize, run_concurrently

FEATURE_COLUMNS = ["flights", "mean_price", "mean_distance"]

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_traveller_features(flights: DataFrame) -> DataFrame:
    """Return each traveller's flight count, mean price and mean distance.

    Only flights with a positive price and distance are included.
    """
    return (
        flights.filter("user_code IS NOT NULL AND price > 0 AND distance_km > 0")
        .groupBy("user_code")
        .agg(
            F.count("*").alias("flights"),
            F.expr("double(sum(price)) / count(*) AS mean_price"),
            F.expr("double(sum(distance_km)) / count(*) AS mean_distance"),
        )
    )


def segment_travellers(
    flights: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return :func:`build_traveller_features` with a ``segment``, numbered by ascending flight count.

    Runs k-means on the standardized, log-transformed features. K-means can converge to a poor
    local optimum, so the best of ``num_runs`` initializations is kept.
    """
    features = materialize(build_traveller_features(flights))
    log_features = [F.ln(name) for name in FEATURE_COLUMNS]
    [stats] = features.select(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).collect()
    if stats[0][0] is None:
        return features.withColumn("segment", F.lit(1))
    scaled_features = [
        (col - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    training_data = features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=40, tol=1e-2)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features.sparkSession,
        *[partial(kmeans.fit, training_data) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return best_model.transform(training_data).select(
        *features.columns, segment_ids[F.col("prediction")].alias("segment")
    )
