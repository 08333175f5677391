"""Tests for joins, surrogate key resolution and skew handling."""

import pytest
from pyspark.sql import functions as F

from starwright.errors import DuplicateColumnError, MissingColumnError
from starwright.operators.joins import flatten, inner_join, lacking, lookup, matching
from starwright.operators.links import is_unresolved, add_unresolved_link, resolve_link
from starwright.operators.skew import SALT, find_hot_keys, salted
from tests.support import (
    assert_rows,
    count_row_frequencies,
    configured,
    get_executed_plan,
    frame,
)


@pytest.fixture
def left(spark):
    return frame(
        spark, "key int, city string", [(1, "a"), (2, "b"), (None, "c"), (9, "orphan")]
    )


def test_inner_join_is_null_safe_drops_unmatched_rows_and_fans_out(spark, left):
    right_df = frame(
        spark, "city string, key int", [("p", 1), ("q", 1), ("r", None), ("s", 5)]
    )
    joined_df = inner_join(left, right_df, "key")
    assert joined_df.columns == ["key", "city_x", "city_y"]
    assert_rows(joined_df, [(1, "a", "p"), (1, "a", "q"), (None, "c", "r")])


@pytest.mark.parametrize("taken", ["city_x", "city_y"])
def test_raises_when_suffixed_column_name_collides(left, taken):
    with pytest.raises(DuplicateColumnError):
        inner_join(left, left.withColumn(taken, F.lit(1)), "key")


def test_raises_when_join_key_is_missing(left):
    with pytest.raises(MissingColumnError):
        inner_join(left, left.drop("key"), "key")


def test_flatten_can_join_on_key_from_earlier_lookup(spark, left):
    key_to_line_df = frame(spark, "key int, line int", [(1, 10), (2, 20)])
    lines_df = frame(spark, "line int, label string", [(10, "ten")])
    assert_rows(
        flatten(left, [(key_to_line_df, "key"), (lines_df, "line")]),
        [(1, "a", 10, "ten")],
    )


def test_null_keys_do_not_match_in_lookup_semi_or_anti_joins(spark, left):
    lookup_df = frame(spark, "key int, label string", [(1, "one"), (None, "none")])
    result_df = lookup(left, lookup_df, "key").select("city", "label")
    assert_rows(result_df, [("a", "one"), ("b", None), ("c", None), ("orphan", None)])
    assert_rows(matching(left, lookup_df.union(lookup_df), "key"), [(1, "a")])
    assert_rows(lacking(left, lookup_df, "key").select("key"), [(2,), (None,), (9,)])


def test_only_unresolved_links_are_updated_to_latest_version(spark):
    rows = [(1, 10, None, None), (2, 11, 10, 1), (3, 10, None, None)]
    rows += [(4, 12, 10, 0), (5, 13, 99, 0), (6, 14, 14, 0)]
    staff_df = frame(spark, "key bigint, code int, boss int, SK_boss bigint", rows)

    resolved_df = resolve_link(staff_df, "boss", staff_df, "code", "key")
    expected = [(1, None), (2, 1), (3, None), (4, 3), (5, 0), (6, 6)]
    assert_rows(resolved_df.select("key", "SK_boss"), expected)
    assert_rows(resolved_df.filter(is_unresolved("boss")).select("boss"), [(99,)])
    assert count_row_frequencies(
        resolve_link(resolved_df, "boss", resolved_df, "code", "key")
    ) == count_row_frequencies(resolved_df)


def test_natural_key_of_zero_resolves_normally(spark):
    facts_df = add_unresolved_link(frame(spark, "code int", [(0,), (None,)]), "code")
    assert_rows(facts_df, [(0, 0), (None, None)])
    dimension_df = frame(spark, "key bigint, code int", [(7, 0), (8, None)])
    assert_rows(
        resolve_link(facts_df, "code", dimension_df, "code", "key"),
        [(0, 7), (None, None)],
    )


@pytest.mark.parametrize("join", [inner_join, lookup, matching, lacking])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(
    spark, many_tasks, join
):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 1, id % 6000) AS key"
    )
    lookup_df = (
        spark.range(20_000)
        .groupBy(F.expr("id % 5000 AS key"))
        .agg(F.max("id").alias("newest"))
    )
    small_scale_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, small_scale_conf):
        assert "skew=true" in get_executed_plan(
            join(facts_df, lookup_df, "key").groupBy("key").sum()
        )


@pytest.fixture
def copies(spark):
    """Return skewed duplicate rows: a third have key 1 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN id % 6000 END AS key"
    return spark.range(0, 90_000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("join", [inner_join, lookup])
def test_salting_distributes_duplicates_without_changing_results(
    spark, many_tasks, copies, join
):
    lookup_df = frame(
        spark, "key bigint, label int", [(key, 0) for key in [None, *range(5000)]]
    )
    assert find_hot_keys(copies, "key").keys() == {1, None}

    joined_df = join(copies, lookup_df, "key", keys_like=copies)
    assert count_row_frequencies(joined_df) == count_row_frequencies(
        join(copies, lookup_df, "key")
    )
    counts_by_key_and_partition = count_row_frequencies(
        joined_df.select("key", F.spark_partition_id())
    )
    assert max(counts_by_key_and_partition.values()) < 15_000


def test_salted_join_preserves_columns_named_like_internal_columns(
    spark, many_tasks, copies
):
    conflicting_df = copies.selectExpr("key", "'coarse' AS _SALT", "7 AS _join_key_0")
    lookup_df = frame(spark, "key bigint, _salt_ string", [(1, "fine")])
    joined_df = inner_join(conflicting_df, lookup_df, "key", keys_like=conflicting_df)
    assert joined_df.columns == ["key", "_SALT", "_join_key_0", "_salt_"]
    assert count_row_frequencies(joined_df) == {(1, "coarse", 7, "fine"): 30_000}


def test_salts_every_hot_key_in_single_partition_input(spark):
    df = spark.range(0, 200_000, 1, 1).selectExpr("id % 40 AS key", "id")
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        salt_counts = find_hot_keys(df, "key")
    salted_df, _ = salted(df, df, "key", salt_counts)
    assert len(salt_counts) == 40
    assert_rows(
        salted_df.groupBy("key").agg(F.count_distinct(SALT)), salt_counts.items()
    )


def test_broadcast_join_skips_salting(spark, copies):
    lookup_df = frame(spark, "key bigint, label int", [(1, 0)])
    assert SALT not in get_executed_plan(
        lookup(copies, lookup_df, "key", keys_like=copies)
    )
