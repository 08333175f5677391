"""Typed reader for well-formed CSV files. For feeds with malformed lines, see `feeds`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starwright.errors import MissingSourceError
from starwright.functions.casts import cast_or_fail
from starwright.functions.nulls import NULL_TOKENS
from starwright.functions.text import quoted
from starwright.operators.columns import normalize_nulls
from starwright.storage.location import StoragePath

# Candidate types for schema inference, in priority order, with the regex their values must match.
INFERRED_TYPES = {
    "bigint": r"^ *[-+]?[0-9]+ *\z",
    "double": r"(?i)^ *[-+]?([0-9]*\.?[0-9]+\.?(e[-+]?[0-9]+)?|inf(inity)?) *\z",
    "boolean": r"(?i)^(true|false)\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:]{8}(\.[0-9]{1,6})?\z",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    null_tokens: Collection[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files with a header row and quotes escaped by doubling.

    A field that exactly matches one of `null_tokens` is read as null, quoted or not. Without a
    `schema`, types are inferred from all rows. The job fails if the header differs from the
    schema, a row has the wrong number of fields, or a value cannot be cast to its column type.

    Quoted line breaks require `multiline`, which makes files unsplittable (one task per file).
    Disable it for very large files that have none.
    """
    if not StoragePath(spark, path).exists():
        raise MissingSourceError(f"{path} does not exist")
    raw_schema = schema and StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path,
        raw_schema,
        header=True,
        escape='"',
        # The default is NUL, so any NUL character preceding a quote would be dropped.
        charToEscapeQuoteEscaping='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    string_df = normalize_nulls(raw_df, null_tokens)
    types = (
        [field.dataType for field in schema]
        if schema
        else _infer_column_types(string_df)
    )
    return string_df.selectExpr(*map(cast_or_fail, string_df.schema, types))


def _infer_column_types(df: DataFrame) -> list[DataType]:
    """Infer the type of each string column.

    Spark's built-in inference supports only one null token, so 'NA' would force a string type.
    """

    def build_inference_expr(name: str) -> str:
        column = quoted(name)
        branches = " ".join(
            f"WHEN every({column} RLIKE r'{pattern}') "
            f"AND count(try_cast({column} AS {type_name})) = count({column}) THEN '{type_name}'"
            for type_name, pattern in INFERRED_TYPES.items()
        )
        return f"CASE {branches} ELSE 'string' END"

    type_names = df.selectExpr(*map(build_inference_expr, df.columns)).first()
    return [DataType.fromDDL(type_name) for type_name in type_names]
