"""String expressions for parsing delimited feed lines and normalizing text for comparison."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Null markers used in the feed files.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")

# A field is either fully quoted with inner quotes doubled, or has no quotes or separators.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(f"({FIELD_PATTERN});")
    )
    return F.when(~line.contains('"'), F.split(line, SEPARATOR)).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace the feeds' missing-value markers with null."""
    return F.when(~text.isin(*MISSING_VALUES), text)


def normalize_spelling(text: Column | str) -> Column:
    """Lowercase text and remove accents and extra spaces so spelling variants compare equal.

    Spark has no Unicode normalization, so an Arrow UDF removes the accents. Apply this to
    distinct values rather than to every row.
    """

    # Defined locally so it is pickled by value and executors do not need the package installed.
    @F.arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(values, "NFD"), r"\p{Mn}", ""
        )

    return F.trim(F.regexp_replace(F.lower(strip_accents(text)), " +", " "))
