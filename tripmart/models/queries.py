"""Entry points that train and apply each model on the feeds in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.fares import predict_holdout_fares
from tripmart.models.forecast import forecast_arrivals
from tripmart.models.hotel_need import score_holdout_trips
from tripmart.models.recommendations import recommend_hotels
from tripmart.models.segments import segment_travellers
from tripmart.sources.feeds import read_flights, read_hotels

# Start dates of the holdout period (fare and hotel models) and of the forecast horizon.
CUTOFF = date(2024, 1, 1)
FORECAST_MONDAY = date(2024, 5, 27)


def fare_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict fares for tickets departing on or after ``cutoff``, training on earlier tickets."""
    return predict_holdout_fares(read_flights(spark, data_dir), cutoff)


def hotel_need_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the hotel booking probability for trips starting on or after ``cutoff``."""
    return score_holdout_trips(
        read_flights(spark, data_dir), read_hotels(spark, data_dir), cutoff
    )


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each traveller's flight behaviour and assign them to one of five segments."""
    return segment_travellers(read_flights(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = FORECAST_MONDAY
) -> DataFrame:
    """Return twelve weeks of forecast and actual arrivals per city."""
    return forecast_arrivals(read_flights(spark, data_dir), first_monday)


def hotel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five hotels per traveller, excluding those they have already booked."""
    return recommend_hotels(read_hotels(spark, data_dir))
