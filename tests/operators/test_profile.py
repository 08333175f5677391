"""Tests for table profiling: duplicate keys and referential integrity metrics."""

from starwright.operators.integrity import (
    check_referential_integrity,
    find_duplicate_keys,
)
from tests.support import assert_rows, frame

NAN = float("nan")


def test_classifies_duplicate_keys_as_exact_versioned_or_conflicting(spark):
    rows = [
        (1, 1, NAN),
        (1, 1, NAN),
        (2, 1, None),
        (2, 2, None),
        (3, 1, 1.0),
        (3, 1, 2.0),
    ]
    rows += [(4, 1, 1.0), (None, 1, 1.0), (None, 1, 1.0)]
    assert_rows(
        find_duplicate_keys(
            frame(spark, "key int, time int, x double", rows), "key", "time"
        ),
        [(1, 2, 1, 1, "repeat"), (2, 2, 2, 2, "versions"), (3, 2, 2, 1, "clash")],
    )


def test_duplicate_parent_keys_do_not_affect_integrity_counts(spark):
    child_df = frame(spark, "code int", zip([1, 1, 8, 9, 9, None]))
    parent_df = frame(spark, "key int", zip([1, 1, None]))
    assert_rows(
        check_referential_integrity(child_df, "code", parent_df, "key"), [(6, 1, 3, 2)]
    )
