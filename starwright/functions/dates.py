"""Date and time expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for malformed or invalid dates."""
    text = F.col(column)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def wall_clock(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal, discarding any time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year.cast("bigint") * 12 + month - 1


def month_index_from_date(date_col: Column | str) -> Column:
    """Return the `month_index` for a date column."""
    return month_index(F.year(date_col), F.month(date_col))
