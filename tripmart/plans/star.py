"""Star schema table definitions: six dimensions, and facts at stay, flight and trip grain.

Every table records its load time in ``Timestamp``. Dates in the facts are ``Date_key`` values of
the time dimension, and the stay and flight facts are partitioned by month (``Yearmo``).
"""

from tripmart.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tripmart.plans.normalize import USERS
from tripmart.sources.tables import Table

_AUDIT_COLUMNS = {"Timestamp": "timestamp_ntz"}

TIME_DIM = Table(
    "Time_dim",
    {
        "Full_date": "date",
        "Date_key": "int",
        "Day_of_week": "int",
        "Day_num_in_month": "int",
        "Day_num_overall": "int",
        "Day_name": "string",
        "Day_abbrev": "string",
        "Weekday_flag": "string",
        "Week_num_in_year": "int",
        "Week_begin_date": "date",
        "Week_begin_date_key": "int",
        "Month_": "int",
        "Month_name": "string",
        "Month_abbrev": "string",
        "Quarter_": "int",
        "Year_": "int",
        "Yearmo": "int",
        "Month_end_flag": "string",
        "Same_day_year_ago": "date",
        **_AUDIT_COLUMNS,
    },
    key="Date_key",
)
HOTELS_DIM = Table(
    "Hotels_dim",
    {
        "hotels_id": "bigint",
        "name_": "string",
        "Place": "string",
        **_AUDIT_COLUMNS,
        "Hotels_SK": "bigint",
    },
    key="Hotels_SK",
)
USERS_DIM = Table(
    "Users_dim",
    {**USERS.columns, **_AUDIT_COLUMNS, "Users_SK": "bigint"},
    key="Users_SK",
)
AIRPORTS_DIM, FLIGHT_TYPE_DIM, AGENCY_DIM = (
    Table(name, {value: "string", **_AUDIT_COLUMNS, key: "bigint"}, key=key)
    for name, value, key in [
        ("Airports_dim", "airport", "Airport_SK"),
        ("Flight_type_dim", "flight_type", "Flight_type_SK"),
        ("Agency_dim", "agency", "Agency_SK"),
    ]
)

STAYS_FACTS = Table(
    "Stays_facts",
    {
        "stays_id": "bigint",
        "travels_id": "bigint",
        "days_": "int",
        "price": AMOUNT_TYPE,
        "total": AMOUNT_TYPE,
        "Users_SK": "bigint",
        "hotel_SK": "bigint",
        "check_in": "int",
        **_AUDIT_COLUMNS,
        "Stays_SK": "bigint",
    },
    partition_by="Yearmo",
    partition_value="check_in DIV 100",
    key="Stays_SK",
)
FLIGHTS_FACTS = Table(
    "Flights_facts",
    {
        "flights_id": "bigint",
        "travel_id": "bigint",
        "price": AMOUNT_TYPE,
        "time_": AMOUNT_TYPE,
        "distance": AMOUNT_TYPE,
        "Users_SK": "bigint",
        "Origin_SK": "bigint",
        "Destination_SK": "bigint",
        "Flight_type_SK": "bigint",
        "Agency_SK": "bigint",
        "departure_date": "int",
        **_AUDIT_COLUMNS,
        "Flights_SK": "bigint",
    },
    partition_by="Yearmo",
    partition_value="departure_date DIV 100",
    key="Flights_SK",
)
TRAVELS_SNAP = Table(
    "Travels_snap",
    {
        "Travels_ID": "bigint",
        "Users_SK": "bigint",
        "Start_Date_key": "int",
        "End_Date_key": "int",
        "Hotels_count": "bigint",
        "Hotels_days": "bigint",
        "Hotels_cost": TOTAL_TYPE,
        "Flights_cost": TOTAL_TYPE,
        "Flights_time": TOTAL_TYPE,
        "Flights_distance": TOTAL_TYPE,
        "Flights_count": "bigint",
        **_AUDIT_COLUMNS,
    },
    key="Travels_ID",
)

VALUE_DIMENSIONS = (AIRPORTS_DIM, FLIGHT_TYPE_DIM, AGENCY_DIM)
DIMENSIONS = (TIME_DIM, HOTELS_DIM, USERS_DIM, *VALUE_DIMENSIONS)
STAR_TABLES = (*DIMENSIONS, STAYS_FACTS, FLIGHTS_FACTS, TRAVELS_SNAP)

# Maps each flight attribute to its foreign key in the fact table and the dimension it references.
FLIGHT_ROLES = {
    "origin": ("Origin_SK", AIRPORTS_DIM),
    "destination": ("Destination_SK", AIRPORTS_DIM),
    "flight_type": ("Flight_type_SK", FLIGHT_TYPE_DIM),
    "agency": ("Agency_SK", AGENCY_DIM),
}

PRIMARY_KEYS = {table: table.key for table in STAR_TABLES}
FOREIGN_KEYS = {
    STAYS_FACTS: {"Users_SK": USERS_DIM, "hotel_SK": HOTELS_DIM, "check_in": TIME_DIM},
    FLIGHTS_FACTS: {
        "Users_SK": USERS_DIM,
        "departure_date": TIME_DIM,
        **dict(FLIGHT_ROLES.values()),
    },
    TRAVELS_SNAP: {
        "Users_SK": USERS_DIM,
        "Start_Date_key": TIME_DIM,
        "End_Date_key": TIME_DIM,
    },
}
