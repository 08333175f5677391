"""Tests for CSV files and line-based feeds. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from starwright.errors import MissingColumnError, MissingSourceError
from starwright.sinks.csv import write_csv
from starwright.sources.csv import read_csv
from starwright.sources.feeds import WRONG_FIELD_COUNT, read_lines, parse_data_lines
from tests.support import assert_rows, configured, frame


def test_round_trip_preserves_special_characters_and_converts_null_tokens(
    spark, tmp_path
):
    strings = [
        " x ",
        "a\r\nb",
        "a\rb",
        '"',
        '\\"',
        "a,b",
        "#x",
        "\U0001f600",
        "NA ",
        "y" * 50_000,
    ]
    strings += ['a\0"b']
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 2**63 - 1, timestamp) for text in [*strings, "", "N/A", "None", None]
    ]
    df = frame(spark, "text string, n bigint, at timestamp_ntz", rows).repartition(3)
    write_csv(df, str(tmp_path / "out"))

    expected = [(text, 2**63 - 1, timestamp) for text in strings + [None] * 4]
    assert_rows(read_csv(spark, str(tmp_path / "out"), df.schema), expected)


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text(
        'n,x,ok,at,word,none\n1,1,true,2024-01-02 03:04:05,1f,\nNA,2.5,,"null",2,NA\n'
    )
    df = read_csv(spark, str(path))
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert_rows(df.select("n", "x", "word"), [(1, 1.0, "1f"), (None, 2.5, "2")])


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text("n\n1\nmany\n")
    with pytest.raises(PySparkException, match="no int: many"):
        read_csv(spark, str(path), StructType.fromDDL("n int")).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, scratch, tmp_path):
    files = {
        name: ["A,B", "", *(f"{name},{n}" for n in range(300))]
        for name in ("x", "y z+%")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_lines(spark, str(tmp_path), ["a", "b"], scratch)
    assert_rows(
        lines_df,
        [(f, n, line) for f in files for n, line in enumerate(files[f], start=1)],
    )


def test_read_lines_raises_on_missing_files_or_header_columns(spark, scratch, tmp_path):
    with pytest.raises(MissingSourceError):
        read_lines(spark, str(tmp_path), ["a", "b"], scratch)
    (tmp_path / "x.csv").write_text("A\n1\n")
    with pytest.raises(MissingColumnError, match="x.csv"):
        read_lines(spark, str(tmp_path / "x.csv"), ["a", "b"], scratch)


def test_parsing_keeps_fields_aligned_with_columns(spark):
    cases = {
        "1,2": ("1", "2", None),
        "1,2,": ("1", "2", None),
        '"1",""2""': ("1", '"2"', None),
        '"NA", NA': (None, " NA", None),
        '",': ('"', None, None),
        "1": ("1", None, WRONG_FIELD_COUNT),
        "1,2,3": ("1", "2", WRONG_FIELD_COUNT),
        "1,2,,": ("1", "2", WRONG_FIELD_COUNT),
        "a,b": ("a", "b", None),
        '"A","B",': ("A", "B", None),
    }
    lines_df = frame(spark, "line_text string", zip([*cases, "", "A,B"]))
    assert_rows(
        parse_data_lines(lines_df, ["a", "b"]),
        [(line, *row) for line, row in cases.items()],
    )


def test_quoted_lowercase_header_is_skipped_on_first_line(spark, scratch, tmp_path):
    (tmp_path / "x.csv").write_text('"a","b"\n1,2\n')
    lines_df = read_lines(spark, str(tmp_path), ["a", "b"], scratch)
    assert_rows(parse_data_lines(lines_df, ["a", "b"]).select("a", "b"), [("1", "2")])
