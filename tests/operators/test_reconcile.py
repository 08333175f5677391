"""Tests for reconciling two copies of a table."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starwright.errors import ConflictError, MissingColumnError, TypeMismatchError
from starwright.operators.reconcile import reconcile
from tests.support import assert_rows, count_row_frequencies, frame

LEFT_SCHEMA = "code string, floor bigint, city string"
RIGHT_SCHEMA = "code string, city string, open boolean"


@pytest.fixture
def right(spark):
    return frame(
        spark, RIGHT_SCHEMA, [("B", "Y", True), ("C", "Z", False), ("D", "W", True)]
    )


def test_merge_preserves_all_keys_and_columns(spark, right):
    left = frame(spark, LEFT_SCHEMA, [("A", 1, "X"), ("B", 2, "Y"), ("C", 3, "Z")])
    result = reconcile(left, right, "code")
    result.require_no_conflicts()
    assert result.merged().columns == ["code", "floor", "city", "open"]
    assert_rows(
        result.merged(),
        [
            ("A", 1, "X", None),
            ("B", 2, "Y", True),
            ("C", 3, "Z", False),
            ("D", None, "W", True),
        ],
    )


def test_conflicts_are_rejected_counted_and_reported(spark, right):
    left = frame(
        spark, LEFT_SCHEMA, [("A", 1, "J"), ("B", 2, "y"), ("C", 3, ""), ("E", 4, None)]
    )
    result = reconcile(left, right, "code")
    assert_rows(result.merged().select("code"), [("A",), ("D",), ("E",)])
    assert_rows(
        result.conflicts().select("left.floor", "right.open"), [(2, True), (3, False)]
    )
    assert_rows(
        result.conflict_cells(), [("B", "city", "y", "Y"), ("C", "city", "", "Z")]
    )
    assert_rows(result.agreement(), [("city", 0, 2, 1, 1, 1, False)])
    with pytest.raises(ConflictError, match="shop.city for 2 keys"):
        result.require_no_conflicts("shop")


def test_null_and_nan_are_missing_values_and_null_keys_match(spark):
    schema = "code int, size double, city string"
    left = frame(spark, schema, [(1, float("nan"), "X"), (None, None, None)] * 2)
    right = frame(spark, schema, [(1, 2.5, None), (None, 4.0, "Y")])
    assert_rows(
        reconcile(left, right, "code").merged(), [(1, 2.5, "X"), (None, 4.0, "Y")]
    )


def test_empty_side_contributes_its_columns(spark, right):
    merged_df = reconcile(
        frame(spark, LEFT_SCHEMA, []), right.limit(1), "code"
    ).merged()
    assert_rows(merged_df, [("B", None, "Y", True)])


def test_merges_sides_that_share_only_the_join_key(spark, right):
    result = reconcile(
        frame(spark, "code string, floor int", [("B", 2)]), right.limit(1), "code"
    )
    result.require_no_conflicts()
    assert_rows(result.merged(), [("B", 2, "Y", True)])
    assert result.conflict_cells().isEmpty()


def test_widens_numeric_types_but_rejects_string_numeric_mismatch(spark):
    int_df = frame(spark, "code int, size int", [(1, 1)])
    widened_df = frame(spark, "code bigint, size double", [(1, 1.0)])
    assert_rows(reconcile(int_df, widened_df, "code").merged(), [(1, 1.0)])
    with pytest.raises(TypeMismatchError, match="size"):
        reconcile(int_df, frame(spark, "code int, size string", [(1, "1")]), "code")


def test_missing_join_key_column_raises(right):
    with pytest.raises(MissingColumnError):
        reconcile(right, right.drop("code"), "code")


def test_distinct_rows_with_same_key_raise_even_on_count(spark, right):
    left = frame(spark, LEFT_SCHEMA, [("A", 1, "X"), ("A", 1, None)])
    with pytest.raises(
        PySparkException, match="left side holds two different rows for code A"
    ):
        reconcile(left, right, "code").merged().count()


cell_strategy = st.sampled_from([None, "", "a", "A"])
tables = st.dictionaries(
    st.integers(0, 30) | st.none(), st.tuples(cell_strategy, cell_strategy), min_size=15
)


@given(tables, tables)
def test_merge_is_commutative_and_idempotent(spark, first, second):
    first, second = (
        frame(
            spark,
            "code int, a string, b string",
            [(key, *row) for key, row in table.items()],
        )
        for table in (first, second)
    )
    assert count_row_frequencies(
        reconcile(first, first, "code").merged()
    ) == count_row_frequencies(first)
    result = reconcile(first, second, "code")
    swapped_result = reconcile(second, first, "code")
    assert count_row_frequencies(result.merged()) == count_row_frequencies(
        swapped_result.merged()
    )
