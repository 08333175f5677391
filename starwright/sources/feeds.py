"""Reader for line-oriented numeric CSV feeds in which any line may be malformed.

A feed is represented as numbered lines (`file_name`, `line_no`, `line_text`). This keeps large
files splittable, lets later lines override earlier ones, and makes rejected lines traceable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.errors import MissingColumnError, MissingSourceError
from starwright.functions.nulls import NULL_TOKENS
from starwright.functions.text import quoted
from starwright.operators.columns import prevent_filter_pushdown, normalize_nulls
from starwright.operators.joins import lookup
from starwright.operators.validation import READ_ERROR
from starwright.storage.location import StoragePath
from starwright.storage.scratch import Scratch

WRONG_FIELD_COUNT = "wrong_field_count"


def read_lines(
    spark: SparkSession, path: str, fields: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Read a file or directory as numbered lines. Each file must start with the header.

    Files are read in input splits. A line's number is its position within its split plus the
    line count of the file's preceding splits.
    """
    location = StoragePath(spark, path)
    if not location.names():
        raise MissingSourceError(f"there is no file at {path}")
    lines = scratch.stage(
        spark.read.text(path).selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        ),
        compact=True,
    )
    window = Window.partitionBy("file_name").orderBy("split")
    lines_before = F.sum(F.count("*")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = scratch.stage(
        lines.groupBy("file_name", "split").agg(
            (F.zeroifnull(lines_before) + 1 - F.min("place")).alias("shift")
        )
    )
    numbered = lookup(lines, split_offsets, ["file_name", "split"]).selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "place + shift AS line_no",
        "line_text",
    )
    invalid_header = (
        numbered.filter("line_no = 1").filter(~F.expr(_matches_header(fields))).first()
    )
    if invalid_header is not None:
        raise MissingColumnError(
            f"{invalid_header.file_name} starts with {invalid_header.line_text!r} "
            f"instead of the header {','.join(fields).upper()!r}"
        )
    # Normalize each file's header to the canonical form that downstream steps skip.
    text = F.when(F.col("line_no") == 1, ",".join(fields).upper()).otherwise(
        F.col("line_text")
    )
    return numbered.withColumn("line_text", text)


def parse_data_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse lines with `parse_fields`, skipping empty lines and headers."""
    return parse_fields(lines.filter(is_data_line(fields)), fields)


def is_data_line(fields: Sequence[str]) -> Column:
    """Return a predicate that excludes empty lines and exact matches of the canonical header.

    Any other variant of the header is treated as data and rejected downstream.
    """
    return ~F.col("line_text").isin("", ",".join(fields).upper())


def parse_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add one string column per field, stripping enclosing quotes and normalizing null tokens.

    One trailing comma is allowed. Any other field count mismatch is recorded in the `READ_ERROR`
    column, which causes the line to be rejected.
    """
    count = len(fields)
    has_valid_count = (
        f"size(parts) = {count} OR (size(parts) = {count + 1} AND parts[{count}] = '')"
    )
    parts = lines.selectExpr("struct(*) AS line", "split(line_text, ',') AS parts")
    values = prevent_filter_pushdown(parts).selectExpr(
        "line",
        *(
            f"{_strip_quotes(f'get(parts, {i})')} AS {quoted(name)}"
            for i, name in enumerate(fields)
        ),
        f"IF({has_valid_count}, NULL, '{WRONG_FIELD_COUNT}') AS {READ_ERROR}",
    )
    parsed = normalize_nulls(values, NULL_TOKENS)
    return prevent_filter_pushdown(parsed.selectExpr("line.*", "* EXCEPT (line)"))


def _matches_header(fields: Sequence[str]) -> str:
    pattern = ",".join(f'"?\\Q{name}\\E"?' for name in fields)
    return f"line_text RLIKE r'(?i)^{pattern},?\\z'"


def _strip_quotes(value: str) -> str:
    return (
        f"""IF({value} LIKE '"%"', substr({value}, 2, length({value}) - 2), {value})"""
    )
