"""Feed date parsing and derived calendar attributes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches month/day/year against the whole string. Year 0000 is invalid.
FEED_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_feed_date(text: Column | str = "date_text") -> Column:
    """Parse an ``M/d/yyyy`` string, returning null for other formats and invalid dates.

    Reordering the parts and casting is faster than using a format pattern and does not
    depend on the session's time parser policy.
    """
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return F.when(
        F.regexp_like(text, F.lit(FEED_DATE_PATTERN)), year_month_day.try_cast("date")
    )


def date_key(date_col: Column | str) -> Column:
    """Return the date as a ``yyyymmdd`` integer."""
    return year_month(date_col) * 100 + F.dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Return the date's year and month as a ``yyyymm`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def same_day_year_ago(date_col: Column | str) -> Column:
    """Return the same month and day one year earlier; 29 February maps to 1 March."""
    return F.date_add(
        F.add_months(F.trunc(date_col, "month"), -12), F.dayofmonth(date_col) - 1
    )


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a year and quarter as a label such as ``2023-Q1``."""
    return F.concat_ws("-Q", year, quarter)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def get_date_range(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if there are no dates."""
    return df.select(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def date_range_as_scalar(date_range: DataFrame) -> Column:
    """Convert a :func:`get_date_range` result to a struct-valued scalar subquery."""
    return date_range.select(F.struct("first_date", "last_date")).scalar()


def explode_date_range(date_range: DataFrame, output_col: str) -> DataFrame:
    """Explode a :func:`get_date_range` result into one row per day, including both endpoints.

    Four-digit years limit the result to fewer than four million rows.
    """
    return date_range.withColumn(
        output_col, F.explode(F.sequence("first_date", "last_date"))
    )
