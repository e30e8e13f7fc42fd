"""End-to-end load tests on five trips with hand-calculated expected results.

Trip 10 has two flights and a stay that must not fan out in joins. The feeds disagree on the owner
of trip 11, which ends with a check-in. Trip 12 has no airline, and its stay is after the last
flight. Trip 13 has no flight, and its hotel's name is used in two cities. The owner of trip 14
is unknown, but its flight still extends the time dimension. All names are fictional.
"""

import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    make_flight,
    rows,
    run_command,
    make_stay,
    write_data_dir,
)
from tripmart.plans.normalize import INVALID_DATES
from tripmart.sources.feeds import FLIGHTS_FEED, HOTELS_FEED
from tripmart.sources.ingest import ingest_feeds
from tripmart.sources.landing import read_lines
from tripmart.sources.store import Store

NOON = datetime(2025, 3, 1, 12)
FILES = {
    "users.csv": """code;company;name;gender;age
0;Alfa;Ana Lima;female;30
1;Alfa;Rui Melo;male;41
2;Beta;Ana Lima;female;25
3;Beta;Noa Dias;none;52
""",
    "hotels.csv": """travelCode;userCode;name;place;days;price;total;date
10;0;Hotel A;Sul;3;50.00;150.00;12/30/2019
11;0;Hotel B;Ilha;2;80.00;160.00;02/29/2020
11;1;Hotel B;Ilha;4;80.00;320.00;03/05/2020
12;2;Hotel C;Norte;2;70.00;140.00;02/01/2021
13;2;Hotel A;Norte;1;50.00;50.00;06/01/2020
""",
    "flights.csv": """travelCode;userCode;from;to;flightType;price;time;distance;agency;date
10;0;Norte;Sul;economic;100.10;1.50;600.00;Sky;12/30/2019
10;0;Sul;Norte;economic;120.20;1.50;600.00;Sky;1/2/2020
11;1;Norte;Ilha;premium;300.00;2.00;800.00;Jet;02/29/2020
12;2;Sul;Norte;economic;90.00;1.50;600.00;;03/01/2020
14;9;Norte;Sul;economic;50.00;1.50;600.00;Sky;01/03/2021
""",
}
ROW_COUNTS = {
    **{"USERS": 4, "HOTELS": 4, "TRAVELS": 5, "FLIGHTS": 5, "HOTELS_STAYS": 5},
    **{"Time_dim": 371, "Hotels_dim": 4, "Users_dim": 4},
    **{"Airports_dim": 3, "Flight_type_dim": 2, "Agency_dim": 3},
    **{"Stays_facts": 4, "Flights_facts": 4, "Travels_snap": 3, "unreadable_dates": 0},
}
SNAPSHOT = [
    (10, 1, 20191230, 20200102, 1, 3, 150, Decimal("220.30"), 3, 1200, 2, NOON),
    (11, 2, 20200229, 20200305, 2, 6, 480, 300, 2, 800, 1, NOON),
    (12, 3, 20200301, 20200301, 0, 0, 0, 90, 1.5, 600, 1, NOON),
]


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landed")
    for name, text in FILES.items():
        (landing_dir / name).write_text(text)
    return str(landing_dir)


@pytest.fixture(scope="module")
def feeds(spark, landed):
    return ingest_feeds(
        read_lines(spark, landed), Store.scratch(spark, "quarantine"), "files"
    )


@pytest.fixture
def stores(spark):
    return Store.scratch(spark, "normalized"), Store.scratch(spark, "warehouse")


def get_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.location).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("name", "feed"), [("normalize_flights", "flights"), ("normalize_stays", "hotels")]
)
def test_query_writes_invalid_dates_report_to_target(
    spark, store, tmp_path, name, feed
):
    bookings = {
        FLIGHTS_FEED: [make_flight(), make_flight(date_text="")],
        HOTELS_FEED: [make_stay(date_text="")],
    }
    data_dir = write_data_dir(tmp_path, bookings)
    run_command(spark, "query", name, "--data", data_dir, "--target", store.location)
    assert_rows(store.read(INVALID_DATES).select("feed", "date_text"), [(feed, "")])
