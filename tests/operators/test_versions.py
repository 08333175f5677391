"""Tests for versioned records: latest version, change detection, validity periods, as-of joins."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starwright.operators.timeline import as_of_lookup, build_validity_periods
from starwright.operators.versions import (
    diff_snapshots,
    latest,
    get_latest_with_version_count,
    filter_new_or_changed,
)
from tests.support import assert_rows, count_row_frequencies, get_executed_plan, frame

VERSIONS_SCHEMA = "key int, time int, a string"


def at(hours):
    return datetime(2024, 3, 8) + timedelta(hours=hours)


def test_latest_returns_entire_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")]
    versions_df = frame(spark, VERSIONS_SCHEMA, rows)
    assert_rows(latest(versions_df, "key", "time"), [(1, 2, None), (2, 1, "only")])
    assert_rows(
        get_latest_with_version_count(versions_df, "key", "time"),
        [(1, 2, None, 2), (2, 1, "only", 1)],
    )


def test_latest_applies_partial_window_limit_before_shuffle(spark):
    versions_df = spark.range(100).selectExpr("id % 2 AS key", "id AS time")
    assert "row_number(), 1, Partial" in get_executed_plan(
        latest(versions_df, "key", "time")
    )


def test_change_detection_uses_null_safe_equality(spark):
    existing_df = frame(
        spark, VERSIONS_SCHEMA, [(1, 1, None), (2, 1, None), (3, 1, "x")]
    )
    incoming_df = frame(
        spark, VERSIONS_SCHEMA, [(1, 2, None), (2, 2, ""), (3, 2, "x"), (4, 2, None)]
    )
    assert_rows(
        filter_new_or_changed(incoming_df, existing_df, "key", ["a"]),
        [(2, 2, ""), (4, 2, None)],
    )


def test_diff_snapshots_reports_cell_level_changes(spark):
    old_df = frame(spark, VERSIONS_SCHEMA, [(1, 5, "48"), (2, 5, None), (3, 5, "same")])
    new_df = frame(
        spark, VERSIONS_SCHEMA, [(1, None, "48.0"), (3, 5, "same"), (4, 6, None)]
    )
    assert_rows(
        diff_snapshots(old_df, new_df, "key", ["time", "a"]),
        [
            (1, "time", "updated", "5", None),
            (1, "a", "updated", "48", "48.0"),
            (2, "time", "deleted", "5", None),
            (4, "time", "inserted", None, "6"),
        ],
    )


def test_validity_periods_match_reference_implementation(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for key, count in enumerate([1, 2, 90]):
        hours = sorted(rng.sample(range(24 * 20), count))
        history = [(key, at(hour), rng.choice([None, "a", "a", "a"])) for hour in hours]
        start_rows = [
            next(group) for _, group in groupby(history, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in start_rows[1:]] + [None]
        for period_no, ((_, start, value), end) in enumerate(
            zip(start_rows, end_times), start=1
        ):
            expected.append((key, period_no, value, start, end, end is None))
        rows += history * 2
    versions_df = frame(spark, "key int, time timestamp_ntz, a string", rows)
    assert_rows(build_validity_periods(versions_df, "key", "time", ["a"]), expected)


def test_validity_periods_distribute_skewed_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(20_000).selectExpr(
        "1 AS key",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-01-01') AS time",
        "id AS a",
    )
    periods_df = build_validity_periods(skewed_df, "key", "time", ["a"])
    partition_counts = count_row_frequencies(
        periods_df.select(F.spark_partition_id(), F.expr("period_no = a + 1"))
    )
    assert (
        all(in_order for _, in_order in partition_counts)
        and partition_counts.total() == 20_000
    )
    assert max(partition_counts.values()) < 7_000


@pytest.mark.parametrize(
    "few_versions", [0, 5, 1000], ids=["sweep", "mixed", "intervals"]
)
def test_as_of_lookup_matches_brute_force(spark, scratch, few_versions):
    rng = random.Random(6)
    versions = [
        (key, at(hour), f"{key}/{hour}")
        for key, count in enumerate([1, 3, 40])
        for hour in rng.sample(range(50, 900), count)
    ]
    events = [
        (rng.choice([0, 1, 2, 9, None]), at(rng.randrange(999))) for _ in range(300)
    ]
    events += [(key, time) for key, time, _ in versions] + [(2, None)]

    def get_version_as_of(key, time):
        candidates = [
            row[1:] for row in versions if row[0] == key and time and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    result_df = as_of_lookup(
        frame(spark, "key int, time timestamp_ntz", events),
        frame(spark, "key int, since timestamp_ntz, label string", versions),
        "key",
        "time",
        "since",
        scratch,
        few_versions=few_versions,
    )
    assert_rows(result_df, [(*event, *get_version_as_of(*event)) for event in events])
