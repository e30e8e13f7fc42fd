"""Tests for streaming jobs over three deliveries, with restarts and one replayed micro-batch."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    make_flight,
    create_df,
    run_command,
    settings,
    make_stay,
    to_arrow,
    make_user,
)
from tripmart.incremental.tickets import UNDATED_FLIGHTS
from tripmart.incremental.trips import read_totals
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED, USERS_FEED
from tripmart.streaming import figures, landing, matching
from tripmart.streaming.runner import read_stream

DAY = date(2022, 3, 7)
START = datetime(2022, 3, 7)


def received_after(**offset):
    return {"received_at": START + timedelta(**offset)}


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that runs a job after each delivery of flights and, optionally, stays."""

    def run(job, *deliveries):
        for index, delivery in enumerate(deliveries):
            streams = []
            for feed, records in zip((FLIGHTS_FEED, HOTELS_FEED), delivery):
                source_dir = tmp_path / feed.name
                source_dir.mkdir(exist_ok=True)
                pq.write_table(to_arrow(feed, records), source_dir / f"{index}.parquet")
                streams.append(read_stream(spark, str(source_dir), feed))
            query = job(*streams, store)
            query.awaitTermination()
            if index == 1:
                delete_last_commit(store)
        return query

    # Use few shuffle partitions, since each one reopens its state store on every restart.
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield run


def delete_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    [commits_dir] = Path(store.location).glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def test_tickets_are_deduplicated_regardless_of_lateness(store, deliver):
    deliver(
        landing.land_flights,
        [[make_flight(agency=None), make_flight(agency=None)]],
        [[make_flight(price=5), make_flight(date_text="soon")]],
        [
            [
                make_flight(agency=None, **received_after(days=900)),
                make_flight(price=5, date_text="03/07/2022"),
            ]
        ],
    )
    landed_flights = landing.read_landed(store).select(
        "agency", "price", "departure_date"
    )
    assert_rows(landed_flights, [(None, 100, DAY), ("Sky", 5, DAY), ("Sky", 5, DAY)])
    assert_rows(store.read(UNDATED_FLIGHTS).select("date_text"), [("soon",)])


def test_arrivals_count_very_late_rows_separately(store, deliver):
    query = deliver(
        figures.track_arrivals,
        [[make_flight(**received_after(days=8)), make_flight(destination="Ilha")]],
        [[make_flight(price=None), make_flight(destination=None)]],
        [[make_flight(**received_after(days=7, hours=23))]],
    )
    arrivals = store.read(figures.DAILY_ARRIVALS).drop("flight_year")
    assert_rows(arrivals, [("Sul", DAY, 2, 100, 1), ("Ilha", DAY, 1, 100, 0)])
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_client_spend_aggregates_both_feeds(spark, store, deliver):
    users = create_df(spark, USERS_FEED, [make_user(1), make_user(2, company=None)])
    deliver(
        partial(figures.track_client_spend, users),
        [[make_flight(), make_flight(user_code=2)], []],
        [[make_flight(user_code=None)], [make_stay(total=40)]],
        [
            [make_flight(date_text="1/1/2020")],
            [make_stay(user_code=77), make_stay(date_text="")],
        ],
    )
    assert_rows(
        store.read(figures.CLIENT_SPEND),
        [
            ("Alfa", 202203, 1, 1, 100, 40),
            (None, 202203, 2, 1, 200, 100),
            ("Alfa", 202001, 1, 0, 100, 0),
        ],
    )


def test_flight_delivered_after_stay_updates_trip_owner(store, deliver):
    deliver(
        figures.track_trips,
        [[], [make_stay(user_code=1), make_stay(travel_code=2)]],
        [
            [
                make_flight(user_code=8, date_text="3/9/2022"),
                make_flight(travel_code=2, user_code=None),
            ],
            [],
        ],
        [[make_flight(user_code=9, date_text="?")], [make_stay(user_code=0)]],
    )
    assert_rows(
        read_totals(store),
        [
            (1, 8, DAY, date(2022, 3, 9), 2, 200, 2, 200),
            (2, None, DAY, DAY, 1, 100, 1, 100),
        ],
    )


def test_stays_match_flights_received_within_a_week(spark, store, deliver):
    at_limit = received_after(hours=168)
    past_limit = received_after(hours=168, microseconds=1)
    later_trip = {"travel_code": 9, **received_after(days=30)}
    # Daylight saving time starts in this time zone that week, which must not shift the join window.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        deliver(
            matching.match_stays,
            [
                [make_flight(), make_flight(), make_flight(destination="Ilha")],
                [make_stay(travel_code=2)],
            ],
            [
                [
                    make_flight(travel_code=2, **at_limit),
                    make_flight(travel_code=2, **past_limit),
                ],
                [make_stay(**at_limit)],
            ],
            [
                [make_flight(**later_trip)],
                [make_stay(**past_limit), make_stay(place="Ilha", **later_trip)],
            ],
        )
    stay_arrivals = store.read(matching.STAY_ARRIVALS)
    pairs = stay_arrivals.select("travel_code", "stay_received", "flight_received")
    assert_rows(
        pairs,
        [(1, at_limit["received_at"], START)] * 2
        + [(2, START, at_limit["received_at"])],
    )


@pytest.mark.parametrize("days_behind", [6, 400])
def test_out_of_order_file_does_not_drop_matches(store, deliver, days_behind):
    later_trip = {"travel_code": 2, **received_after(days=days_behind)}
    deliver(
        matching.match_stays,
        [[make_flight(), make_flight(travel_code=3)], [make_stay()]],
        [[make_flight(**later_trip)], [make_stay(**later_trip)]],
        [[], [make_stay(travel_code=3)]],
    )
    assert_rows(
        store.read(matching.STAY_ARRIVALS).select("travel_code"), [(1,), (2,), (3,)]
    )


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, store, deliver):
    deliver(landing.land_flights, [[make_flight()]])
    [checkpoint] = Path(store.location).glob("_checkpoints/*")
    checkpoint.rename(checkpoint.with_name("mislaid"))
    with pytest.raises(Exception, match="another checkpoint"):
        deliver(landing.land_flights, [[make_flight(price=5)]])


def test_rows_with_epoch_timestamp_are_not_dropped_as_late(store, deliver):
    epoch = {"received_at": datetime(1970, 1, 1)}
    deliver(matching.match_stays, [[make_flight(**epoch)], [make_stay(**epoch)]])
    assert store.read(matching.STAY_ARRIVALS).count() == 1


def test_stream_command_processes_all_files_in_source_dir(spark, store, tmp_path):
    source_dir = tmp_path / "flights_feed.parquet"
    source_dir.mkdir()
    for index in range(2):
        pq.write_table(
            to_arrow(FLIGHTS_FEED, [make_flight()]), source_dir / f"{index}.parquet"
        )
    path_args = ["--data", str(tmp_path), "--store", store.location]
    run_command(spark, "stream", "land-flights", *path_args, "--files-per-batch=1")
    assert len(store.loads(landing.LANDED_FLIGHTS)) == 2
    assert landing.read_landed(store).count() == 1
