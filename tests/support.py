"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.wholesale.schemas import EXTRACTS

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def frame(spark, schema, rows):
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_extract(spark, folder, name, rows):
    """Append rows to the named extract as a single Parquet file."""
    extract_df = frame(spark, EXTRACTS[name], rows).coalesce(1)
    extract_df.write.parquet(f"{folder}/{name}.parquet", mode="append")


def count_row_frequencies(df):
    """Return a Counter of the DataFrame's rows as tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows(df, expected):
    assert count_row_frequencies(df) == Counter(expected)


def run_sql(sql, folder):
    """Run DuckDB SQL over a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, folder):
    assert_tables_equal(df.toArrow(), run_sql(sql, folder))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is ignored, and floats are compared to 11 significant digits.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _count_normalized_rows(actual) == _count_normalized_rows(expected)


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _count_normalized_rows(table):
    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )
