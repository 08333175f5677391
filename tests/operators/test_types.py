"""Tests for validating values and casting them to the warehouse column types."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starwright.errors import MissingSuffixError, UnknownSuffixError
from starwright.functions.dates import parse_iso_date, wall_clock
from starwright.functions.suffixes import (
    NOT_A_NUMBER,
    NOT_WHOLE,
    OUT_OF_RANGE,
    SUFFIX_TYPES,
    TOO_LONG,
    TextColumnType,
    get_column_type,
)
from starwright.functions.text import normalize_text, full_name
from tests.support import assert_rows, configured, frame

NAN, INFINITY = float("nan"), float("inf")

# Each case is (suffix, source type, {input value: expected cast value or violated rule}).
CASES = [
    (
        "number",
        "string",
        {
            "48": 48,
            "48.0": 48,
            " 048 ": 48,
            "-2147483648.00 ": -(2**31),
            "0" * 60: 0,
            None: None,
        }
        | {"48.5": NOT_WHOLE, "48." + "0" * 40 + "1": NOT_WHOLE}
        | dict.fromkeys(["2147483648", "2147483647.5", "9" * 60], OUT_OF_RANGE)
        | dict.fromkeys(
            ["", "abc", "1e3", "+1", "1.", ".5", "48\n", "\t48", "4 8"], NOT_A_NUMBER
        ),
    ),
    (
        "number",
        "double",
        {48.0: 48, NAN: None, 48.5: NOT_WHOLE, 1e-30: NOT_WHOLE}
        | dict.fromkeys([2.0**31, -INFINITY, 1e300], OUT_OF_RANGE),
    ),
    (
        "number",
        "bigint",
        {2**31 - 1: 2**31 - 1, 2**31: OUT_OF_RANGE, -(2**63): OUT_OF_RANGE},
    ),
    ("number", "decimal(9,2)", {Decimal("48.00"): 48, Decimal("48.50"): NOT_WHOLE}),
    ("id", "string", {str(2**63 - 1): 2**63 - 1, str(2**63): OUT_OF_RANGE, "-0": 0}),
    ("id", "bigint", {-(2**63): -(2**63), 2**63 - 1: 2**63 - 1}),
    (
        "money",
        "string",
        {
            "1.23455": Decimal("1.2346"),
            "-1.23455": Decimal("-1.2346"),
            "12,50": NOT_A_NUMBER,
        }
        | {
            "9" * 15 + ".99994": Decimal("9" * 15 + ".9999"),
            "9" * 15 + ".99995": OUT_OF_RANGE,
        },
    ),
    (
        "money",
        "double",
        {
            1.00005: Decimal("1.0001"),
            999999999999999.9: Decimal("999999999999999.9"),
            NAN: None,
        }
        | dict.fromkeys([1e15, -1e15, INFINITY], OUT_OF_RANGE),
    ),
    (
        "percentage",
        "string",
        {
            "0.33": Decimal("0.33"),
            "0": 0,
            "1.0": OUT_OF_RANGE,
            "0.9999999999999": OUT_OF_RANGE,
        },
    ),
    (
        "percentage",
        "double",
        {-0.75: Decimal("-0.75"), 1.0: OUT_OF_RANGE, 7.0: OUT_OF_RANGE},
    ),
    ("bool", "int", {0: False, 1: True, -7: True, None: None}),
    ("bool", "boolean", {False: False, True: True}),
    (
        "bool",
        "string",
        {"0.0": False, " 10": True, "0.5": NOT_WHOLE, "yes": NOT_A_NUMBER},
    ),
    ("bool", "double", {0.0: False, 2.0: True, 0.5: NOT_WHOLE, INFINITY: OUT_OF_RANGE}),
    (
        "name",
        "string",
        {"\U0001f600" * 80: "\U0001f600" * 80, "x" * 81: TOO_LONG, "None": "None"},
    ),
    ("char", "string", {"": "", "F": "F", "F ": TOO_LONG}),
    ("code", "bigint", {-12: "-12"}),
    ("description", "string", {"x" * 70_000: "x" * 70_000}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "suffix, source, outcomes", CASES, ids=[f"{c[0]}-{c[1]}" for c in CASES]
)
def test_casts_valid_values_and_reports_violated_rules(
    spark, suffix, source, outcomes, ansi
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = frame(spark, f"place int, value {source}", enumerate(outcomes))
        column_type = SUFFIX_TYPES[suffix]
        field = df.schema["value"]
        validated_df = df.selectExpr(
            "place",
            column_type.fits(field),
            column_type.broken_rule(field),
            column_type.converted(field),
        )
        rows = sorted(validated_df.collect())
    assert [value if is_valid else rule for _, is_valid, rule, value in rows] == list(
        outcomes.values()
    )
    assert all(is_valid == (rule is None) for _, is_valid, rule, _ in rows)
    assert validated_df.dtypes[-1][1] == column_type.spark_type


def test_double_is_rounded_from_its_shortest_decimal_representation(spark):
    rng = random.Random(1)
    prices = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 6))
        for _ in range(5000)
    ]
    df = frame(spark, "price double", zip(prices))
    converted_df = df.selectExpr(
        "price", SUFFIX_TYPES["money"].converted(df.schema["price"])
    )
    quantum = Decimal("0.0001")
    assert_rows(
        converted_df,
        [(p, Decimal(repr(p)).quantize(quantum, ROUND_HALF_UP)) for p in prices],
    )


def test_column_name_requires_known_case_sensitive_suffix():
    with pytest.raises(MissingSuffixError):
        get_column_type("CITY")
    for name in ("CITY_town", "CITY_NAME"):
        with pytest.raises(UnknownSuffixError):
            get_column_type(name)
    assert get_column_type("PRODUCT_id_name") == TextColumnType(80)
    assert get_column_type("CITY_town", {"town": TextColumnType(5)}) == TextColumnType(
        5
    )


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2024-1-01", "2024-01-01\n", "2024", None]
    )
    df = frame(spark, "text string", zip(expected))
    assert_rows(df.select("text", parse_iso_date("text")), expected.items())


def test_load_time_is_not_shifted_by_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert spark.range(1).select(wall_clock(dst_gap_time)).first()[0] == dst_gap_time


def test_full_name_preserves_whitespace_and_propagates_nulls(spark):
    names_df = frame(
        spark, "first string, last string", [("A ", "B"), ("A", None), ("", "")]
    )
    assert_rows(
        names_df.select(full_name("first", "last")), [("A  B",), (None,), (" ",)]
    )


def test_normalize_text_changes_only_spaces_and_ascii_letters(spark):
    assert (
        spark.range(1).select(normalize_text(F.lit("  \tÉCOLE Rd "))).first()[0]
        == "\tÉcole rd"
    )
