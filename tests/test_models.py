"""Models outperform naive baselines on holdout data and handle sparse or empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_flight, create_df, rows, make_stay
from tripmart.functions.dates import parse_feed_date
from tripmart.models import queries
from tripmart.models.fares import predict_holdout_fares
from tripmart.models.forecast import forecast_arrivals
from tripmart.models.hotel_need import score_holdout_trips
from tripmart.models.queries import CUTOFF, FORECAST_MONDAY
from tripmart.models.recommendations import (
    PRIOR_STAYS,
    MIN_RULE_CONFIDENCE,
    RULE_Z_SCORE,
    recommend_hotels,
)
from tripmart.models.segments import FEATURE_COLUMNS, segment_travellers
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, read_flights, read_hotels

PREDICTION_COLUMNS = {
    queries.fare_model: "predicted_price",
    queries.hotel_need_model: "probability",
    queries.traveller_segments: "segment",
    queries.demand_forecast: "forecast_flights",
    queries.hotel_recommendations: "score",
}


@pytest.mark.parametrize("model", PREDICTION_COLUMNS)
def test_predictions_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, model, awkward_dir, empty_dir
):
    result = model(spark, awkward_dir)
    empty_result = model(spark, empty_dir)
    predictions = result.toPandas()[PREDICTION_COLUMNS[model]]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes


def test_fare_model_outperforms_median_baseline(spark, sample_dir):
    predictions = queries.fare_model(spark, sample_dir).toPandas()
    actual_price = predictions.price.astype(float)
    mae = (predictions.predicted_price - actual_price).abs().mean()
    assert mae < 0.3 * (actual_price - actual_price.median()).abs().mean()


def test_fare_model_trains_only_on_tickets_before_cutoff(spark):
    holdout_flights = [
        make_flight(date_text="1/1/2024", price=price, agency=None)
        for price in (1, 9999)
    ]
    predictions = predict_holdout_fares(
        create_df(spark, FLIGHTS_FEED, [make_flight(price=80), *holdout_flights]),
        CUTOFF,
    )
    assert [row.predicted_price for row in predictions.collect()] == pytest.approx(
        [80, 80]
    )


def test_hotel_need_ranks_trips_with_a_stay_higher(spark, sample_dir):
    trips = queries.hotel_need_model(spark, sample_dir).toPandas()
    num_positive = trips.has_stay.sum()
    num_negative = (~trips.has_stay).sum()
    u_statistic = (
        trips.probability.rank()[trips.has_stay].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) > 0.7
    assert trips.probability.mean() == pytest.approx(trips.has_stay.mean(), abs=0.03)


@pytest.mark.parametrize("booked", [True, False])
def test_hotel_need_trains_on_single_class_without_label_leakage(spark, booked):
    flights = create_df(
        spark,
        FLIGHTS_FEED,
        [make_flight(), make_flight(travel_code=2, date_text="1/1/2024")],
    )
    stays = create_df(spark, HOTELS_FEED, [make_stay(travel_code=1 if booked else 2)])
    [trip] = score_holdout_trips(flights, stays, CUTOFF).collect()
    assert (trip.has_stay, trip.probability) == (not booked, float(booked))


def test_segments_are_compact_and_ordered_by_flight_frequency(spark, sample_dir):
    travellers = queries.traveller_segments(spark, sample_dir).toPandas()
    log_features = np.log(travellers[FEATURE_COLUMNS])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(travellers.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.flights.is_monotonic_increasing
    )

    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), travellers.segment - 1
    ]
    assert assigned_sq_distances.sum() < 0.5 * (scaled_features.values**2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() > 0.97


def test_identical_travellers_share_one_segment(spark):
    flights = create_df(
        spark, FLIGHTS_FEED, [make_flight(user_code=code) for code in range(7)]
    )
    assert rows(segment_travellers(flights), "segment") == {(1,): 7}


def compute_relative_forecast_error(flights):
    """Return total absolute error relative to a flat baseline, and the actual flight count."""
    days_ago = F.datediff(F.lit(FORECAST_MONDAY), parse_feed_date())
    last_year_counts = rows(flights.where(days_ago.between(1, 364)), "destination")
    weeks = forecast_arrivals(flights, FORECAST_MONDAY).collect()
    forecast_error = sum(
        abs(week.forecast_flights - week.actual_flights) for week in weeks
    )
    baseline_error = sum(
        abs(last_year_counts[week.destination,] / 52 - week.actual_flights)
        for week in weeks
    )
    return forecast_error / baseline_error, sum(week.actual_flights for week in weeks)


def test_forecast_outperforms_flat_baseline(spark, sample_dir):
    assert compute_relative_forecast_error(read_flights(spark, sample_dir))[0] < 0.95


def test_forecast_outperforms_flat_baseline_by_wider_margin_on_large_sample(
    spark, large_sample_dir
):
    relative_error, actual_flights = compute_relative_forecast_error(
        read_flights(spark, large_sample_dir)
    )
    assert actual_flights >= 10_000 and relative_error <= 0.9


def test_forecast_captures_large_annual_peak(spark):
    history_dates = [
        FORECAST_MONDAY - timedelta(days=days_ago) for days_ago in range(1, 1097)
    ]
    history_dates += [date(year, 6, 12) for year in (2021, 2022, 2023)] * 700
    flights = create_df(
        spark,
        FLIGHTS_FEED,
        [make_flight(date_text=f"{day:%m/%d/%Y}") for day in history_dates],
    )
    weeks = (
        forecast_arrivals(flights, FORECAST_MONDAY).orderBy("week_begin_date").collect()
    )
    assert weeks[2].forecast_flights == pytest.approx(707, rel=0.35)
    assert max(week.forecast_flights for week in weeks[3:]) < 15


@pytest.mark.parametrize("days", [30, 1100])
def test_constant_demand_gives_flat_forecast_regardless_of_future_data(spark, days):
    history_dates = [
        FORECAST_MONDAY - timedelta(days=days_ago) for days_ago in range(1, days + 1)
    ]
    flights = [
        make_flight(date_text=f"{day:%m/%d/%Y}")
        for day in [*history_dates, *[FORECAST_MONDAY] * 500]
    ]
    flights.append(make_flight(date_text="5/28/2024", destination="Newcomer"))
    forecast = forecast_arrivals(
        create_df(spark, FLIGHTS_FEED, flights), FORECAST_MONDAY
    )
    weeks = forecast.orderBy("week_begin_date").collect()
    assert [week.actual_flights for week in weeks] == [500, *[0] * 11]
    assert weeks[-1].week_begin_date == date(2024, 8, 12)
    assert [week.forecast_flights for week in weeks] == pytest.approx(
        [7] * 12, rel=0.01
    )


@pytest.mark.parametrize("flooded", [360, 40_000])
def test_single_day_spike_of_duplicates_is_not_treated_as_seasonality(spark, flooded):
    history_dates = [
        FORECAST_MONDAY - timedelta(days=days_ago)
        for days_ago in [*range(1, 1100), *[flooded] * 500]
    ]
    flights = create_df(
        spark,
        FLIGHTS_FEED,
        [make_flight(date_text=f"{day:%m/%d/%Y}") for day in history_dates],
    )
    weeks = forecast_arrivals(flights, FORECAST_MONDAY).collect()
    assert [week.forecast_flights for week in weeks] == pytest.approx([7] * 12, rel=0.1)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, data):
    stays = read_hotels(spark, request.getfixturevalue(data))
    interactions = set(rows(stays.select("user_code", "hotel_name", "place").dropna()))
    hotel_counts = Counter(row[1:] for row in interactions)
    city_counts = Counter(row[2] for row in interactions)
    user_counts = Counter(row[0] for row in interactions)
    user_city_counts = Counter(row[::2] for row in interactions)

    dated_stays = rows(stays, parse_feed_date(), "user_code", "hotel_name", "place")
    first_stay_dates = {
        row[1:]: row[0] for row in sorted(r for r in dated_stays if None not in r)[::-1]
    }
    hotels_by_user = defaultdict(list)
    pair_counts = Counter()
    for row in sorted(
        interactions, key=lambda row: (first_stay_dates.get(row, date.min), row)
    ):
        hotels_by_user[row[0]].append(row[1:])
    for hotel_sequence in hotels_by_user.values():
        pair_counts.update(
            [*pairwise(hotel_sequence), *pairwise(reversed(hotel_sequence))]
        )
    antecedent_counts = Counter(antecedent for antecedent, _ in pair_counts.elements())
    rule_scores = Counter()
    for (antecedent, consequent), count in pair_counts.items():
        if (
            confidence := (count - RULE_Z_SCORE * count**0.5)
            / antecedent_counts[antecedent]
        ) >= MIN_RULE_CONFIDENCE:
            for code in (
                code for code in user_counts if antecedent in hotels_by_user[code]
            ):
                rule_scores[code, consequent] += confidence

    def compute_score(code, hotel):
        city_affinity = user_city_counts[code, hotel[1]] / city_counts[hotel[1]]
        popularity_score = hotel_counts[hotel] * (
            city_affinity + PRIOR_STAYS / len(interactions)
        )
        return (rule_scores[code, hotel] + popularity_score) / (
            user_counts[code] + PRIOR_STAYS
        )

    scores_by_user = {code: [] for code in user_counts}
    for code, _, *hotel, score in recommend_hotels(stays).orderBy("ranking").collect():
        assert (code, *hotel) not in interactions and score == pytest.approx(
            compute_score(code, tuple(hotel))
        )
        scores_by_user[code].append(score)
    for code, actual_scores in scores_by_user.items():
        candidate_scores = [
            compute_score(code, hotel)
            for hotel in hotel_counts
            if (code, *hotel) not in interactions
        ]
        assert actual_scores == pytest.approx(
            sorted(candidate_scores, reverse=True)[:5]
        )


def test_co_booked_hotel_outranks_more_popular_hotels(spark):
    stays = [make_stay(user_code=code, hotel_name="A") for code in range(21)]
    stays += [
        make_stay(user_code=code, hotel_name="B", place="Ilha") for code in range(1, 21)
    ]
    stays += [
        make_stay(user_code=100 + code, hotel_name=f"Other {code % 6}")
        for code in range(6 * 21)
    ]
    top_recommendation = recommend_hotels(create_df(spark, HOTELS_FEED, stays)).where(
        "user_code = 0 AND ranking = 1"
    )
    assert top_recommendation.first().hotel_name == "B"


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, sample_dir):
    stays = read_hotels(spark, sample_dir).dropna(
        subset=["user_code", "hotel_name", "place"]
    )
    is_train = F.col("received_at") < date(2023, 1, 1)
    train_set = set(rows(stays.where(is_train), "user_code", "hotel_name", "place"))
    holdout_set = set(rows(stays.where(~is_train), "user_code", "hotel_name", "place"))

    hotels_by_popularity = [
        hotel
        for hotel, _ in Counter(row[1:] for row in sorted(train_set)).most_common()
    ]
    baseline_recommendations = {
        (code, *hotel)
        for code in {row[0] for row in train_set}
        for hotel in [
            hotel for hotel in hotels_by_popularity if (code, *hotel) not in train_set
        ][:5]
    }
    recommendations = set(
        rows(
            recommend_hotels(stays.where(is_train)), "user_code", "hotel_name", "place"
        )
    )
    assert len(recommendations & holdout_set) > 1.2 * len(
        baseline_recommendations & holdout_set
    )
