"""Predict a trip's hotel booking probability from its flights alone, for offer targeting."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.bookings import all_bookings
from tripmart.session import materialize

# Booking propensity rises with nights away and levels off after about a week. A zero-night trip is
# either a day return or one-way, and the leg count distinguishes the two. All features have low
# cardinality, so trips with identical values can be aggregated into one weighted training row.
FEATURES = {
    "overnight": "int(nights > 0)",
    "first_week_nights": "least(nights, 7)",
    "log_nights": "floor(log2(nights + 1))",
    "single_leg": "int(legs = 1)",
    "leg_count": "least(legs, 8)",
    "log_distance": "floor(2 * log2(greatest(longest_km, 1)))",
    "late_in_week": "int(weekday(start_date) >= 4)",
}


def build_trip_features(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return ``start_date``, features and the ``has_stay`` label per trip with a dated flight."""
    flight_day = F.when(F.col("is_flight"), F.col("day"))
    return (
        all_bookings(flights, hotels)
        .groupBy("travel_code")
        .agg(
            F.min(flight_day).alias("start_date"),
            F.datediff(F.max(flight_day), F.min(flight_day)).alias("nights"),
            F.count_if("is_flight").alias("legs"),
            F.max("distance_km").alias("longest_km"),
            F.expr("bool_or(NOT is_flight) AS has_stay"),
        )
        .dropna(subset=["travel_code", "start_date"])
        .withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})
        .select("travel_code", "start_date", "has_stay", *FEATURES)
    )


def fit(trips: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of :func:`build_trip_features`."""
    trip_counts = trips.groupBy(
        F.col("has_stay").cast("double").alias("label"), *FEATURES
    ).count()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, tol=1e-4
    )
    return regression.fit(assembler.transform(materialize(trip_counts)))


def predict(model: LogisticRegressionModel, trips: DataFrame) -> DataFrame:
    """Predict each trip's hotel booking ``probability``.

    The model is applied as a column expression, which avoids building a vector per row and
    serializing the model's training summary into the tasks.
    """
    terms = [
        F.col(name) * weight
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return trips.withColumn("probability", probability).drop(*FEATURES)


def score_holdout_trips(
    flights: DataFrame, hotels: DataFrame, cutoff: date
) -> DataFrame:
    """Train on trips that start before ``cutoff`` and score the rest.

    Returns an empty DataFrame if there is no training data.
    """
    trips = materialize(build_trip_features(flights, hotels))
    is_train = F.col("start_date") < cutoff
    if trips.filter(is_train).isEmpty():
        return (
            trips.limit(0)
            .drop(*FEATURES)
            .withColumn("probability", F.lit(None).cast("double"))
        )
    return predict(fit(trips.filter(is_train)), trips.filter(~is_train))
