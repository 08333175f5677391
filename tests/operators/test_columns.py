"""Tests for renaming, selecting and validating columns."""

import pytest

from starwright.errors import (
    DuplicateColumnError,
    DuplicateKeyError,
    InvalidValueError,
    MissingColumnError,
    ColumnCountError,
)
from starwright.operators.columns import (
    drop_required_columns,
    exclude_columns,
    normalize_nulls,
    rename_columns,
    require_column_count,
)
from starwright.operators.validation import require_no_rejected_rows, require_unique_key
from starwright.wholesale.vocabulary import VOCABULARY
from tests.support import assert_rows, frame


def with_columns(spark, *names):
    return spark.range(2).selectExpr(
        *(f"{i} AS `{name}`" for i, name in enumerate(names))
    )


def test_renames_are_simultaneous_and_case_sensitive(spark):
    renamed_df = rename_columns(
        with_columns(spark, "a", "b", "c.d"), {"a": "b", "b": "a", "C.D": "x"}
    )
    assert renamed_df.first().asDict() == {"b": 0, "a": 1, "c.d": 2}


def test_rename_rejects_synonyms_that_map_to_same_column(spark):
    with pytest.raises(DuplicateColumnError, match="EMAIL_address"):
        VOCABULARY.rename(with_columns(spark, "email", "e_mail"))


def test_keeps_only_vocabulary_columns_in_original_order(spark):
    df = with_columns(spark, "YEAR_number", "COMPANY_NAME", "OTHER_id", "CITY_name")
    assert VOCABULARY.keep_vetted(df).columns == ["YEAR_number", "CITY_name"]


def test_exclude_ignores_missing_column_but_drop_raises(spark):
    df = with_columns(spark, "a", "b", "c")
    assert exclude_columns(df, ["A", "b", "z"]).columns == ["a", "c"]
    assert drop_required_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(MissingColumnError):
        drop_required_columns(df, ["z"])


def test_require_column_count_checks_columns_not_rows(spark):
    df = with_columns(spark, "a", "b", "c")
    assert require_column_count(df, 3) is df
    for column_count in (2, 5):
        with pytest.raises(ColumnCountError):
            require_column_count(df, column_count)


def test_only_nan_and_null_markers_become_null(spark):
    rows = [
        (float("nan"), "NA"),
        (float("inf"), "NA "),
        (0.0, "None"),
        (None, "it's \\"),
    ]
    cleaned_df = normalize_nulls(
        frame(spark, "amount double, word string", rows), ["NA", "it's \\"]
    )
    assert_rows(
        cleaned_df, [(None, None), (float("inf"), "NA "), (0.0, "None"), (None, None)]
    )


def test_validation_splits_rows_and_reports_all_rejection_reasons(spark):
    rows = [(1, "48.0", "x" * 99), (None, "4.5", None), (3, None, None)]
    df = frame(spark, "order_number bigint, quantity string, note string", rows)
    validation = VOCABULARY.validate(df, required=["order_number"])

    assert_rows(validation.typed(), [(1, 48, "x" * 99), (3, None, None)])
    (rejected_row,) = validation.rejected().collect()
    assert rejected_row.quantity == "4.5"
    assert rejected_row.reasons == [
        ("order_number", "missing_key"),
        ("quantity", "not_whole"),
    ]
    with pytest.raises(InvalidValueError, match="orders.order_number .* missing_key"):
        require_no_rejected_rows(validation.rejected(), "orders")


@pytest.mark.parametrize("extra", [63, -1, None])
def test_require_unique_key_rejects_duplicate_or_null_key(spark, extra):
    keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    require_unique_key(frame(spark, "key bigint", zip(keys)), "key")
    with pytest.raises(DuplicateKeyError):
        require_unique_key(frame(spark, "key bigint", zip([*keys, extra])), "key")
