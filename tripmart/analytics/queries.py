"""Analytics queries that run on the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    answers,
    clients,
    demand,
    estimates,
    fares,
    hotels,
    network,
    questions,
    travellers,
    trips,
)
from tripmart.analytics.itineraries import build_itineraries
from tripmart.analytics.measures import FeedMeasures
from tripmart.plans.bookings import (
    all_bookings,
    flight_bookings,
    flight_date_range,
    with_defect,
)
from tripmart.plans.queries import LOAD_TIME
from tripmart.sources.feeds import read_feeds, read_flights, read_hotels, read_users
from tripmart.sources.store import Store, generate_load_name


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client companies by flight spend and, separately, by hotel spend."""
    return questions.rank_clients(_load_measures(spark, data_dir).client_spend())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most arriving flights."""
    return questions.get_top_destinations(
        _load_flight_measures(spark, data_dir).arrivals()
    )


def trips_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by the year and quarter of their start date."""
    return _load_measures(spark, data_dir).quarterly_trips()


def peak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter with the most trips in each year."""
    return questions.get_peak_quarters(trips_by_quarter(spark, data_dir))


def yearly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per year, with the year-over-year change."""
    return questions.compute_yearly_trend(trips_by_quarter(spark, data_dir))


def top_hotel_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel with the most stays in each city."""
    return questions.get_top_hotel_per_city(
        _load_measures(spark, data_dir).hotel_stays()
    )


def top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hotels with the most stays."""
    return questions.get_top_hotels(_load_measures(spark, data_dir).hotel_stays())


def top_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten travellers with the most trips."""
    return questions.get_top_travellers(
        _load_flight_measures(spark, data_dir).traveller_trips()
    )


def client_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, trips and travellers by company, year and quarter, with subtotals."""
    return clients.build_spend_rollup(
        read_users(spark, data_dir), _bookings(spark, data_dir)
    )


def client_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per client, filling in missing months."""
    return clients.build_monthly_statement(
        read_users(spark, data_dir), _bookings(spark, data_dir)
    )


def flights_vs_year_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily arrivals year over year."""
    return demand.compare_arrivals_year_over_year(read_flights(spark, data_dir))


def weekly_airline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly flights per airline, with a four-week moving average."""
    return demand.count_weekly_flights_by_airline(read_flights(spark, data_dir))


def airline_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's yearly market share and rank per city pair."""
    return demand.compute_airline_shares(read_flights(spark, data_dir))


def route_fare_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per route and flight type."""
    return fares.compute_route_statistics(read_flights(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares above twice or below half the median for their route and flight type."""
    return fares.find_fare_outliers(read_flights(spark, data_dir))


def missed_fare_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missed savings per client against the lowest comparable fare within three days."""
    return fares.compute_missed_savings(
        read_users(spark, data_dir), read_flights(spark, data_dir)
    )


def flight_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of flight types by gender and age band."""
    return fares.compute_class_mix(
        read_users(spark, data_dir), read_flights(spark, data_dir)
    )


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's monthly room nights, revenue and busiest night."""
    return hotels.compute_monthly_occupancy(read_hotels(spark, data_dir))


def destination_hotel_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trips flying to each city that also book a hotel there."""
    return hotels.compute_attach_rate(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def trip_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip by how its legs connect."""
    return trips.classify_trips(read_flights(spark, data_dir))


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trip's flights and stays in travel order."""
    return build_itineraries(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def overnight_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overnight visits per city."""
    return trips.count_overnight_visits(read_flights(spark, data_dir))


def traveller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traveller retention by first-flight cohort."""
    return travellers.compute_cohort_retention(read_flights(spark, data_dir))


def trip_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps between each traveller's trips."""
    return travellers.find_gaps_and_overlaps(read_flights(spark, data_dir))


def travellers_away_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and their distinct travellers per day."""
    return travellers.count_active_trips_per_day(read_flights(spark, data_dir))


def traveller_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank travellers by spend, with cumulative shares."""
    return travellers.compute_spend_concentration(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def colleague_travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of colleagues connected by shared flights."""
    return travellers.find_colleague_groups(
        read_users(spark, data_dir), read_flights(spark, data_dir)
    )


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest cost and the fewest legs between each pair of airports."""
    return network.connections(read_flights(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports as hubs using weighted PageRank."""
    return network.compute_hub_scores(read_flights(spark, data_dir))


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per city, by quarter and overall."""
    return estimates.estimate_distinct_visitors(read_flights(spark, data_dir))


def approx_trip_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trip cost per year."""
    return estimates.estimate_trip_cost_quantiles(
        read_flights(spark, data_dir), read_hotels(spark, data_dir)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.5% of all flights."""
    return estimates.find_frequent_routes(read_flights(spark, data_dir))


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_flights(spark, data_dir)
    return with_defect(
        all_bookings(flights, read_hotels(spark, data_dir)), flight_date_range(flights)
    )


def _load_measures(spark: SparkSession, data_dir: str) -> FeedMeasures:
    return FeedMeasures(read_users(spark, data_dir), _bookings(spark, data_dir))


def _load_flight_measures(spark: SparkSession, data_dir: str) -> FeedMeasures:
    """Load the flight-only measures without reading the hotel feed."""
    bookings = with_defect(flight_bookings(read_flights(spark, data_dir)))
    return FeedMeasures(read_users(spark, data_dir), bookings)
