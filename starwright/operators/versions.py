"""Deduplication and change detection for tables with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.text import quoted, text_literal
from starwright.operators.joins import Keys, to_key_list

_RANK = "_rank"


def latest(frame: DataFrame, key: Keys, order_by: Keys) -> DataFrame:
    """Return the latest row per key according to `order_by`, breaking ties arbitrarily.

    Spark applies the rank limit before and after the shuffle, so each input task shuffles at most
    one row per key, regardless of the number of versions.
    """
    window = Window.partitionBy(*to_key_list(key)).orderBy(
        *map(F.desc, to_key_list(order_by))
    )
    ranked_df = frame.withColumn(_RANK, F.row_number().over(window))
    return ranked_df.filter(f"{_RANK} = 1").drop(_RANK)


def get_latest_with_version_count(
    frame: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return the latest row per key, with the number of distinct timestamps as `version_count`."""
    return (
        latest(frame, [key, time_column], time_column)
        .groupBy(key)
        .agg(
            F.max_by(F.struct("*"), time_column).alias("row"),
            F.count("*").alias("version_count"),
        )
        .select("row.*", "version_count")
    )


def filter_new_or_changed(
    incoming_df: DataFrame,
    current_df: DataFrame,
    key: Keys,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or differ from the current row in `compare_columns`.

    Both inputs must have one row per key. Comparisons are null-safe.
    """
    columns = map(quoted, dict.fromkeys([*to_key_list(key), *compare_columns]))
    join_condition = " AND ".join(
        f"incoming.{name} <=> stored.{name}" for name in columns
    )
    return incoming_df.alias("incoming").join(
        current_df.alias("stored"), F.expr(join_condition), "anti"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed column, with the old and new values as strings.

    Each snapshot must have one row per key. If a key is missing from a snapshot, its values there
    are treated as null. `change_kind` is 'inserted', 'deleted' or 'updated'.
    """
    struct_sql = f"struct({', '.join(map(quoted, compare_columns))})"
    joined_df = old_df.selectExpr(quoted(key), f"{struct_sql} AS old").join(
        new_df.selectExpr(quoted(key), f"{struct_sql} AS new"), key, "full"
    )
    stack_args = ", ".join(
        f"{text_literal(name)}, string(old.{field}), string(new.{field}), old.{field} <=> new.{field}"
        for name, field in zip(compare_columns, map(quoted, compare_columns))
    )
    return (
        joined_df.filter("NOT old <=> new")
        .selectExpr(
            quoted(key),
            "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated')) AS change_kind",
            f"stack({len(compare_columns)}, {stack_args}) AS (column_name, old_value, new_value, same)",
        )
        .filter("NOT same")
        .select(quoted(key), "column_name", "change_kind", "old_value", "new_value")
    )
