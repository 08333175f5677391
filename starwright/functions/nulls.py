"""Helpers for normalizing missing values to null."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from starwright.functions.text import quoted, text_literal

# Placeholders that spreadsheets and DataFrame libraries write to CSV for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def supports_nan(data_type: DataType) -> bool:
    """Return whether the data type can represent NaN."""
    return isinstance(data_type, (FloatType, DoubleType))


def normalize_nulls_sql(field: StructField, null_tokens: Collection[str] = ()) -> str:
    """Return SQL that replaces NaN and exact string matches of `null_tokens` with null."""
    value = quoted(field.name)
    if supports_nan(field.dataType):
        return f"IF(isnan({value}), NULL, {value})"
    if null_tokens and isinstance(field.dataType, StringType):
        return f"IF({value} IN ({', '.join(map(text_literal, null_tokens))}), NULL, {value})"
    return value


def normalize_nulls(field: StructField, null_tokens: Collection[str] = ()) -> Column:
    """Replace NaN and exact string matches of `null_tokens` with null."""
    return F.expr(normalize_nulls_sql(field, null_tokens))
