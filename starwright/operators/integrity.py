"""Key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each non-null `natural_key` that has multiple rows, and the `kind` of duplication.

    'repeat': all rows are exact duplicates. 'clash': two different rows share a `time_col` value.
    'versions': all other cases. Rows are grouped by all columns, then by time, then by key, so each
    step reduces the rows per key and no task has to collect them all.
    """
    return (
        df.filter(F.isnotnull(key))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).alias("natural_key"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct(time_col).alias("extract_count"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "*",
            """CASE WHEN distinct_rows = 1 THEN 'repeat'
                    WHEN distinct_rows > extract_count THEN 'clash'
                    ELSE 'versions' END AS kind""",
        )
    )


def check_referential_integrity(
    df: DataFrame, column: str, target_df: DataFrame, target_column: str
) -> DataFrame:
    """Summarize a foreign key in one row: `row_count`, `null_rows`, `orphan_rows`, `orphan_keys`.

    Both sides are reduced to their distinct values before the join.
    """
    value_counts_df = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("uses")
    )
    target_keys_df = target_df.groupBy(F.col(target_column).alias("value")).agg(
        F.lit(True).alias("known")
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return value_counts_df.join(target_keys_df, "value", "left").selectExpr(
        "zeroifnull(sum(uses)) AS row_count",
        "zeroifnull(sum(uses) FILTER (WHERE value IS NULL)) AS null_rows",
        f"zeroifnull(sum(uses) FILTER (WHERE {is_orphan})) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )
