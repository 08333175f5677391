"""Helpers for renaming, dropping and validating columns.

Spark resolves names case-insensitively, but a column mapping may change only the case. Names are
therefore matched case-sensitively, in Python. Nothing in this module triggers a Spark job.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.errors import DuplicateColumnError, MissingColumnError, ColumnCountError
from starwright.functions.nulls import normalize_nulls_sql
from starwright.functions.text import quoted, text_literal


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "table"
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnError` if a named column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {missing}")
    return df


def require_column_count(
    df: DataFrame, expected_count: int, table: str = "table"
) -> DataFrame:
    """Return `df` unchanged, or raise `ColumnCountError` unless it has `expected_count` columns."""
    if len(df.columns) != expected_count:
        raise ColumnCountError(
            f"{table} is declared with {expected_count} columns but has {df.columns}"
        )
    return df


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise `DuplicateColumnError` if any names are duplicates, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise DuplicateColumnError(f"more than one column would be named {duplicates}")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that collides with no column in `dfs`, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the order given."""
    return df.selectExpr(*map(quoted, names))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so names may be swapped. Unused entries are ignored."""
    names = [new_names.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df if names == df.columns else df.toDF(*names)


def exclude_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    remaining_columns = [name for name in df.columns if name not in names]
    return (
        df if remaining_columns == df.columns else select_columns(df, remaining_columns)
    )


def drop_required_columns(
    df: DataFrame, names: Collection[str], table: str = "table"
) -> DataFrame:
    """Drop the named columns, raising if one is missing because that indicates schema drift."""
    return exclude_columns(require_columns(df, names, table), names)


def normalize_nulls(df: DataFrame, tokens: Collection[str] = ()) -> DataFrame:
    """Replace NaN, and strings that exactly match one of `tokens`, with null."""
    return df.selectExpr(
        *(
            f"{normalize_nulls_sql(field, tokens)} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


def align_column_types(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Cast shared columns with mismatched types to string in both DataFrames."""
    right_types = dict(right_df.dtypes)
    mismatched = (
        name for name, dtype in left_df.dtypes if right_types.get(name, dtype) != dtype
    )
    string_casts = {name: F.col(quoted(name)).cast("string") for name in mismatched}
    return left_df.withColumns(string_casts), right_df.withColumns(string_casts)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add a pushdown barrier so downstream filters reuse columns instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions, which is
    expensive when they parse strings. It does not push a filter below a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. With `pad`, missing columns are filled with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=pad), dfs)


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a `label_column` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{text_literal(name)} AS {label_column}", "*")
        for name, df in dfs_by_name.items()
    )
