"""Skew-resistant equi-joins for data in which one key holds a large share of the rows.

No broadcast hints are used: Spark broadcasts a side whose size is below its threshold. For larger
inputs, hot keys are handled in two ways.

Adaptive query execution (AQE) splits an oversized partition, but only if both sides come directly
from a shuffle and nothing downstream relies on the join's partitioning. Joining to a table that was
just grouped by the same key silently disables this. Null-safe equality shuffles on its own
expressions, which preserves the required plan shape unless two such joins on the same key are
consecutive.

Similar rows compress so well that byte sizes understate skew, so joins of large tables are also
salted. To enable salting, pass `keys_like`: a table that is cheap to scan and has the same key
distribution as the left side, usually the stored table that the left side was derived from.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import quoted
from starwright.operators.columns import (
    select_columns,
    rename_columns,
    require_columns,
    require_distinct_names,
    unique_column_name,
)
from starwright.operators.sizing import fits_broadcast
from starwright.operators.skew import SALT, find_hot_keys, salted

Keys = str | Sequence[str]


def inner_join(
    left: DataFrame, right: DataFrame, on: Keys, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner-join two DataFrames using null-safe key equality.

    Join keys appear once in the result. Any other column present on both sides appears twice,
    with the suffix `_x` for the left value and `_y` for the right.
    """
    keys = to_key_list(on)
    overlapping_cols = set(left.columns).intersection(right.columns).difference(keys)
    left = rename_columns(left, {name: f"{name}_x" for name in overlapping_cols})
    right = rename_columns(right, {name: f"{name}_y" for name in overlapping_cols})
    return _join(left, right, keys, "inner", keys_like=keys_like)


def flatten(frame: DataFrame, lookups: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join lookup tables to `frame` in order. A join key may come from an earlier lookup."""
    joined_df = frame
    for table, on in lookups:
        joined_df = inner_join(
            joined_df, table, on, keys_like=frame if on in frame.columns else None
        )
    return joined_df


def null_safe_left_join(
    frame: DataFrame, table: DataFrame, on: Keys, condition: str = "true"
) -> DataFrame:
    """Left-join using null-safe key equality and an additional SQL `condition`."""
    return _join(frame, table, to_key_list(on), "left", condition)


def lookup(
    frame: DataFrame,
    table: DataFrame,
    on: Keys,
    condition: str = "true",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join the columns of `table`, with nulls for unmatched rows. Null keys never match.

    Each row must match at most one row of `table` on the key and the additional SQL `condition`.
    """
    keys = to_key_list(on)
    return _join(
        frame, _drop_null_keys(table, keys), keys, "left", condition, keys_like
    )


def matching(
    frame: DataFrame, table: DataFrame, on: Keys, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `frame` whose key is in `table` (semi join). Null keys never match."""
    keys = to_key_list(on)
    distinct_keys_df = select_columns(_drop_null_keys(table, keys), keys).distinct()
    return _join(frame, distinct_keys_df, keys, "semi", keys_like=keys_like)


def lacking(frame: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `frame` whose key is null or not in `table` (anti join)."""
    keys = to_key_list(on)
    return _join(
        frame,
        select_columns(_drop_null_keys(table, keys), keys).distinct(),
        keys,
        "anti",
    )


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _drop_null_keys(table: DataFrame, keys: list[str]) -> DataFrame:
    require_columns(table, keys, "the right side of the join")
    return table.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: str = "true",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    require_columns(left, keys, "the left side of the join")
    require_columns(right, keys, "the right side of the join")
    if keys_like is not None and not fits_broadcast(right):
        if bucket_counts := find_hot_keys(keys_like, keys[0]):
            salt_col = unique_column_name(SALT, left, right)
            left, right = salted(left, right, keys[0], bucket_counts, salt_col)
            return _join(left, right, [*keys, salt_col], how, condition).drop(salt_col)
    key_aliases = {
        key: unique_column_name(f"_join_key_{i}", left, right)
        for i, key in enumerate(keys)
    }
    right = rename_columns(right, key_aliases)
    require_distinct_names(left.columns + right.columns)
    key_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right, F.expr(f"{key_condition} AND ({condition})"), how).drop(
        *key_aliases.values()
    )
