"""Year and date parsing for date, timestamp and possibly malformed string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def extract_year_string(date_col: str) -> Column:
    """Return the first four characters of the column if they are ASCII digits, otherwise null."""
    prefix = col(date_col).cast("string").substr(1, 4)
    return when(prefix.rlike("^[0-9]{4}"), prefix)


def extract_year(date_col: str) -> Column:
    """Return the result of ``extract_year_string`` as an integer."""
    return extract_year_string(date_col).cast("int")


def in_year(date_col: str, year: int) -> Column:
    """Check whether the column starts with the given year. Supports predicate pushdown."""
    return col(date_col).cast("string").startswith(str(year))


def parse_date(date_col: str) -> Column:
    """Parse the column's ``yyyy-MM-dd`` prefix, returning null if it is not a valid date."""
    prefix = col(date_col).cast("string").substr(1, 10)
    return when(
        prefix.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix.try_cast("date")
    )
