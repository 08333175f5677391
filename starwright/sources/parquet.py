"""Batch and streaming readers for tables stored as `<name>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.errors import MissingSourceError
from starwright.operators.columns import require_columns
from starwright.storage.location import StoragePath

# By default, Spark's file stream source ignores files over a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, raising if a column in `schema` is missing instead of filling it with nulls."""
    path = f"{folder}/{name}.parquet"
    if not StoragePath(spark, path).exists():
        raise MissingSourceError(f"{path} does not exist")
    df = spark.read.parquet(path)
    if schema in (None, df.schema):
        return df
    require_columns(df, schema.names, path)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, reading about `batch_bytes` per micro-batch."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.schema(schema).parquet(f"{folder}/{{{name}.parquet}}")
