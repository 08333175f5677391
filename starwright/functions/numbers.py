"""Arithmetic helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null unless the denominator is positive."""
    return F.expr(
        f"IF({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
    )
