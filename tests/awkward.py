"""Small edge-case feeds with nulls, duplicates, ties, boundary values and unusual text.

All data is synthetic, including the malformed lines. Values are sampled from short lists so
that rows often collide on any combination of columns.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import make_file_lines
from tripmart.sources.feeds import (
    FEED_LINES,
    FLIGHTS_FEED,
    HOTELS_FEED,
    USER_UPDATES,
    USERS_FEED,
)
from tripmart.sources.ingest import FEED_FILES

MAX_AMOUNT = "9999999999999999.99"
KNOWN_USER_CODES = [-(2**63), -1, *range(30), 2**63 - 1]
CITIES = ["São Luís", "Sul", "Norte"]
EDGE_CASE_PLACES = [
    None,
    "",
    " ",
    "SAO  LUIS ",
    "São Luís",
    "sul",
    'a;"b"',
    "～",
    "𠀋",
]
EDGE_CASE_TEXT = [
    None,
    "",
    "NA",
    " padded ",
    '"',
    "#x",
    "a\\b",
    "two\nlines",
    "cr\r\nlf",
    "x" * 3000,
]
NAMES = [
    "ana",
    "Ana ",
    "anna",
    "annna",
    "anja",
    "an",
    "aná",
    "a",
    "",
    " ",
    "an𠀋",
    "nana",
    None,
]
VALID_DATES = [
    "2/27/2023",
    "3/1/2023",
    "03/01/2023",
    "12/31/2023",
    "1/1/2024",
    "2/29/2024",
    "3/2/2024",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2023-03-01",
    "3/1/23",
    "003/1/2023",
    "3/1/02023",
    "٣/١/٢٠٢٣",
]
EDGE_CASE_DATES += ["2/29/2023", "13/1/2023", "0/1/2023", "1/1/0000"]
EDGE_CASE_DATES += [" 3/1/2023", "3/1/2023\n", "3/1/2023 00:00"]
EDGE_CASE_NUMBERS = [
    "1,5",
    "+1",
    " 1",
    "1e3",
    "1.",
    ".5",
    "1.234",
    "1.5",
    "-0",
    "007",
    "٣",
    "9" * 17,
]

VALUES_BY_COLUMN = {
    "travel_code": [None, -(2**63), 2**63 - 1, *range(90), *[7] * 30],
    "user_code": [None, None, *KNOWN_USER_CODES, -5, -4, 40, *[3] * 10],
    "company": [None, "", "alfa", "Beta", *["Alfa"] * 8],
    "user_name": NAMES,
    "gender": [None, "", "female", "male"],
    "age": [None, -1, 0, 120, 121, *[30] * 12],
    "origin": EDGE_CASE_PLACES + CITIES * 7,
    "destination": EDGE_CASE_PLACES + CITIES * 7 + ["Ilha"],
    "place": EDGE_CASE_PLACES + CITIES * 7,
    "flight_type": [None, "", "Saver", *["saver"] * 8],
    "agency": EDGE_CASE_TEXT + ["Sky", "Jet"] * 10,
    "hotel_name": EDGE_CASE_TEXT + ["Hotel A", "Hotel B"] * 8,
    "price": [
        None,
        0,
        -20,
        "0.01",
        50,
        100,
        100,
        "100.01",
        200,
        "200.03",
        450,
        MAX_AMOUNT,
    ],
    "total": [None, 0, -20, 100, 100, 200, MAX_AMOUNT],
    "flight_hours": [None, 0, "1.25"],
    "distance_km": [None, 0, -1, 600, "1234.56"],
    "stay_days": [None, -1, 0, 1, 1, 2, 2, 3, 365, 366, 2**31 - 1],
    "date_text": EDGE_CASE_DATES + VALID_DATES * 8,
    "received_at": [
        datetime(*day) + timedelta(hours=hours, microseconds=micros)
        for day in [(2023, 1, 1), (2023, 3, 2), (2024, 1, 1), (2024, 3, 4)]
        for hours in (0, 168)
        for micros in (-1, 0)
    ],
    "changed_at": [
        datetime(*day) + timedelta(microseconds=micros)
        for day in [(2023, 3, 1), (2024, 1, 1)]
        for micros in (-1, 0, 1)
    ],
}


def generate_tables(seed=1):
    rng = Random(seed)

    def generate_record(table, **overrides):
        return {
            name: (
                overrides[name]
                if name in overrides
                else rng.choice(VALUES_BY_COLUMN[name])
            )
            for name in table.columns
        }

    def with_duplicates(records):
        redelivered = [
            record | {"received_at": rng.choice(VALUES_BY_COLUMN["received_at"])}
            for record in rng.sample(records, 25)
        ]
        return records + redelivered + rng.sample(records, 25)

    stays_outside_calendar = [
        generate_record(HOTELS_FEED, date_text=day)
        for day in ["2/26/2023", "3/3/2024"] * 5
    ]
    stays_without_flights = [
        generate_record(HOTELS_FEED, travel_code=code) for code in range(100, 110)
    ]
    # Updates always have a non-null user_code.
    user_codes = rng.choices(
        [code for code in VALUES_BY_COLUMN["user_code"] if code is not None], k=70
    )
    updates = [
        generate_record(USER_UPDATES, update_id=n, user_code=code)
        for n, code in enumerate(user_codes)
    ]
    later_changed_at = datetime(2025, 1, 1)
    updates += [
        updates[n] | {"update_id": 70 + n, "changed_at": later_changed_at}
        for n in range(9)
    ]
    return {
        USERS_FEED: [
            generate_record(USERS_FEED, user_code=code) for code in KNOWN_USER_CODES
        ],
        FLIGHTS_FEED: with_duplicates(
            [generate_record(FLIGHTS_FEED) for _ in range(300)]
        ),
        HOTELS_FEED: with_duplicates([generate_record(HOTELS_FEED) for _ in range(120)])
        + stays_outside_calendar
        + stays_without_flights,
        USER_UPDATES: updates + rng.sample(updates, 10),
        FEED_LINES: _generate_feed_lines(rng),
    }


def _generate_feed_lines(rng):
    def generate_field(name, data_type):
        value = rng.choice(VALUES_BY_COLUMN[name])
        if data_type != "string" and rng.random() < 0.06:
            value = rng.choice(EDGE_CASE_NUMBERS)
        text = (
            rng.choice(["", "NA", "N/A", "NULL", "NaN"])
            if value is None
            else str(value)
        )
        text = text.replace("\n", " ")
        needs_quotes = ";" in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv_lines(feed):
        columns = rng.sample(
            list(zip(feed.headers, feed.columns.items())), len(feed.headers)
        )
        header = ";".join(name for name, _ in columns)
        body = [
            ";".join(generate_field(*column) for _, column in columns)
            for _ in range(40)
        ]
        line = body[0]
        return [
            header,
            *body,
            "",
            " ",
            header,
            line + ";",
            line[:-9],
            '"' + line,
            line + '"',
            line,
        ]

    users, flights, hotels = FEED_FILES
    files = [(feed.name, generate_csv_lines(feed)) for feed in FEED_FILES * 2]
    files += [
        (users.name, generate_csv_lines(users)[:1]),
        (users.name, ["", *generate_csv_lines(users)[:5]]),
        (users.name, ["code;code;name;gender;age", "1;2;x;y;3"]),
        (users.name, ['"code;company;name;gender;age', "1;a;b;c;3"]),
        (flights.name, generate_csv_lines(hotels)[:5]),
        ("other feed.csv", generate_csv_lines(users)[:5]),
    ]
    lines = [
        line
        for n, (name, csv_lines) in enumerate(files)
        for line in make_file_lines(n, name, *csv_lines)
    ]
    with_gaps = make_file_lines(-7, hotels.name, *generate_csv_lines(hotels))[::2]
    without_first_line = make_file_lines(
        2**40, hotels.name, "", *generate_csv_lines(hotels)
    )[1:6]
    return lines + with_gaps + without_first_line
