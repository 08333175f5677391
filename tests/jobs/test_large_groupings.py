"""Tests for order line aggregations that are too large for a single task."""

from datetime import datetime

from pyspark.sql import functions as F

from starwright.operators import sizing, skew
from starwright.reports import marts, sql
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from tests.support import assert_matches_sql, assert_rows, write_extract


def write_order_lines(spark, output_dir, codes):
    """Write synthetic order lines with the given codes and read them back as a DataFrame."""
    rows = [
        (code, code // 5, code % 7, 1, 1.0, 2.0, 2.0, datetime(2024, 1, 1))
        for code in codes
    ]
    write_extract(spark, output_dir, "order_details", rows)
    return Extracts(spark, output_dir)["order_details"]


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "GROUP_BYTES", 2**12)

    def get_max_partition_size(count):
        df = views.order_lines(
            write_order_lines(spark, tmp_path / str(count), range(count))
        )
        sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == count
        return max(sizes)

    assert get_max_partition_size(40_000) < 1.5 * get_max_partition_size(10_000)


def test_removes_duplicates_for_hot_and_regular_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "GROUP_BYTES", 2**10)
    details_df = write_order_lines(
        spark, tmp_path, [*range(200), *range(50), *[7] * 10_000]
    )
    assert skew.find_hot_keys(details_df, "order_detail_code").keys() == {7}
    assert_rows(
        views.order_lines(details_df).select("order_detail_code"), zip(range(200))
    )


def test_order_totals_match_sql_above_grouping_limit(
    spark, rough_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(sizing, "GROUP_BYTES", 2**13)
    assert sizing.exceeds_grouping_limit(Extracts(spark, rough_dir)["order_header"])
    assert_matches_sql(
        marts.order_totals(spark, rough_dir), sql.ORDER_TOTALS_SQL, rough_dir
    )
