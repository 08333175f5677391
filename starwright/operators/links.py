"""Resolve foreign key columns to the surrogate keys of the rows they reference.

The link for column `X` is stored as `SK_X`. It is null if `X` is null, 0 while the referenced row
is unknown, and positive once resolved. A resolved link is never updated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.operators.sizing import is_broadcastable

UNRESOLVED = 0
_TARGET = "_target"


def link_column_name(column: str) -> str:
    """Return the name of the link (surrogate key) column for `column`."""
    return f"SK_{column}"


def add_unresolved_link(df: DataFrame, column: str) -> DataFrame:
    """Add the link column for `column`, set to `UNRESOLVED` wherever `column` is not null."""
    placeholder = F.when(F.isnotnull(column), F.lit(UNRESOLVED).cast("bigint"))
    return df.withColumn(link_column_name(column), placeholder)


def is_unresolved(column: str) -> Column:
    """Return a predicate that is true where the link for `column` is unresolved."""
    return F.col(link_column_name(column)) == UNRESOLVED


def needs_shuffle(target_df: DataFrame, target_column: str, surrogate_key: str) -> bool:
    """Return whether joining to `target_df` needs a shuffle, given only two columns are read."""
    return not is_broadcastable(target_df.select(target_column, surrogate_key))


def resolve_link(
    df: DataFrame,
    column: str,
    target_df: DataFrame,
    target_column: str,
    surrogate_key: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Set each unresolved link for `column` to the key of the latest matching `target_df` row.

    Later versions get higher surrogate keys, so the latest row is the one with the highest
    `surrogate_key`. No rows are added or removed, and `target_df` may be `df` itself. For
    `keys_like`, see `joins`.
    """
    latest_keys_df = target_df.groupBy(F.col(target_column).alias(column)).agg(
        F.max(surrogate_key).alias(_TARGET)
    )
    link_col = link_column_name(column)
    resolved_link = F.coalesce(F.when(is_unresolved(column), F.col(_TARGET)), link_col)
    is_shuffle_join = needs_shuffle(target_df, target_column, surrogate_key)
    joined_df = lookup(
        df, latest_keys_df, column, keys_like=keys_like if is_shuffle_join else None
    )
    return joined_df.withColumn(link_col, resolved_link).drop(_TARGET)
