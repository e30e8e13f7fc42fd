"""Predict ticket fares with a log-linear regression.

Class, airline and season have multiplicative effects on a fare, so the model is linear in log
price. The log transform also limits the influence of outliers, such as a tenfold price.

Tickets are grouped by class, airline, month and a narrow distance bucket. Weighted least squares
on the group means gives the same fit as on individual tickets, so only the aggregation and the
final lookup scale with the size of the feed.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_feed_date
from tripmart.operators.joins import lookup
from tripmart.session import materialize

# Natural logs of the minimum and maximum prices that a feed can represent.
LOG_PRICE_RANGE = (-4.6, 36.8)

GROUPING_EXPRS = {
    "class_name": "coalesce(flight_type, '')",
    "airline_name": "coalesce(agency, '')",
    "month_start": "trunc(departure_date, 'month')",
    "log_distance": "rint(16 * ln(double(distance_km) / 1000)) / 16",
}
# The airline-class feature cross lets the model distinguish categories whose hashes collide.
CATEGORICAL_FEATURES = {
    "fare_class": "lower(trim(class_name))",
    "airline": "lower(trim(airline_name))",
    "product": "lower(concat_ws('|', trim(airline_name), trim(class_name)))",
    "season": "monthname(month_start)",
}
NUMERIC_FEATURES = {
    "length": "log_distance",
    "length_squared": "log_distance * log_distance",
    "years": "unix_date(month_start) / 365.25D",
}

_OUTPUT_COLUMNS = [
    "travel_code",
    "departure_date",
    "origin",
    "destination",
    "flight_type",
    "agency",
    "distance_km",
    "price",
]


def filter_valid_tickets(flights: DataFrame) -> DataFrame:
    """Return the flights with a positive price and distance and a valid ``departure_date``."""
    return flights.withColumn("departure_date", parse_feed_date()).filter(
        "price > 0 AND distance_km > 0 AND departure_date IS NOT NULL"
    )


def fit(tickets: DataFrame) -> PipelineModel | None:
    """Fit the model on the output of :func:`filter_valid_tickets`; return None if it is empty."""
    fare_groups = materialize(
        _with_derived_columns(tickets, GROUPING_EXPRS)
        .groupBy(*GROUPING_EXPRS)
        .agg(F.avg(F.ln("price")).alias("label"), F.count("*").alias("tickets"))
    )
    if fare_groups.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=512,
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        # Without standardization, regularization mostly shrinks rare categories such as typos.
        LinearRegression(
            weightCol="tickets", solver="normal", regParam=1e-4, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        _with_derived_columns(fare_groups, CATEGORICAL_FEATURES | NUMERIC_FEATURES)
    )


def predict(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_price``, which is finite even for missing and unseen categories."""
    min_log_price, max_log_price = map(F.lit, LOG_PRICE_RANGE)
    price = F.exp(
        F.least(F.greatest("prediction", min_log_price), max_log_price)
    ).alias("predicted_price")
    keyed_tickets = _with_derived_columns(tickets, GROUPING_EXPRS)
    fare_groups = _with_derived_columns(
        keyed_tickets.select(*GROUPING_EXPRS).distinct(),
        CATEGORICAL_FEATURES | NUMERIC_FEATURES,
    )
    predictions = materialize(
        model.transform(fare_groups).select(*GROUPING_EXPRS, price)
    )
    return lookup(keyed_tickets, predictions, list(GROUPING_EXPRS)).drop(
        *GROUPING_EXPRS
    )


def predict_holdout_fares(flights: DataFrame, cutoff: date) -> DataFrame:
    """Train on tickets that depart before ``cutoff`` and predict fares for the rest.

    Returns an empty DataFrame if there is no training data.
    """
    tickets = filter_valid_tickets(flights).select(*_OUTPUT_COLUMNS)
    is_train = F.col("departure_date") < cutoff
    model = fit(tickets.filter(is_train))
    if model is None:
        return tickets.limit(0).withColumn(
            "predicted_price", F.lit(None).cast("double")
        )
    return predict(model, tickets.filter(~is_train))


def _with_derived_columns(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
