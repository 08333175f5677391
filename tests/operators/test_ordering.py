"""Tests for global row numbers and running sums across partitions."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starwright.operators import ordering
from starwright.operators.ordering import (
    SortedRows,
    add_row_numbers,
    estimate_sort_partitions,
)
from tests.support import assert_rows, frame


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(
    spark, scratch, many_tasks, partitions
):
    rng = random.Random(3)
    words = [None, "", "Z", "a", "Ａ", "\U0001f600"]
    rows = [(rng.choice([None, -1, 0, 5]), rng.choice(words)) for _ in range(300)]
    df = frame(spark, "n int, word string", rows).repartition(partitions)

    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    numbered_df = add_row_numbers(df, ["n", "word"], "key", scratch, after=2**40)
    assert_rows(
        numbered_df, [(*row, key) for key, row in enumerate(rows, start=2**40 + 1)]
    )


def test_adds_row_number_column_to_empty_input(spark, scratch):
    numbered_df = add_row_numbers(frame(spark, "n int", []), ["n"], "key", scratch)
    assert numbered_df.dtypes == [("n", "int"), ("key", "bigint")]
    assert numbered_df.isEmpty()


def test_skewed_sort_key_is_spread_across_partitions(spark, scratch):
    skewed_df = spark.range(0, 1_500_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 7, xxhash64(id)) AS n"
    )
    numbered_df = add_row_numbers(scratch.stage(skewed_df), ["n"], "key", scratch)
    counts_by_file_df = numbered_df.filter("n = 7").groupBy(F.input_file_name()).count()
    assert counts_by_file_df.count() > 1
    assert_rows(numbered_df.selectExpr("min(key)", "max(key)"), [(1, 1_500_000)])


def test_sort_partition_count_scales_with_data_size(spark):
    assert estimate_sort_partitions(spark.range(10)) == 1
    assert estimate_sort_partitions(spark.range(10**13)) > 500_000


def test_raises_when_partition_exceeds_row_limit(
    spark, scratch, many_tasks, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROW_IN_PARTITION", 7)
    with pytest.raises(OverflowError):
        add_row_numbers(spark.range(100), ["id"], "key", scratch)


def test_running_sums_are_exact_across_partitions(spark, scratch, many_tasks):
    unscaled_amounts = [10**33 + i for i in range(40)]
    rows = [
        (i, Decimal(f"{amount}E-4")) for i, amount in enumerate(unscaled_amounts)
    ] + [(40, None)]
    sorted_rows = SortedRows(
        frame(spark, "place int, amount decimal(38,4)", rows), ["place"], scratch
    )
    totals_df = sorted_rows.with_columns(
        {"total": sorted_rows.running_sum("amount")}
    ).drop("amount")
    assert_rows(
        totals_df,
        enumerate(
            Decimal(f"{total}E-4") for total in accumulate([*unscaled_amounts, 0])
        ),
    )
