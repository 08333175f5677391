"""Test the report jobs against their reference SQL."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import pytest

from starwright.reports import customers, marts, products, sales, sql, staff, stock
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    write_extract,
)

REFERENCE_SQL = {
    marts.sales_mart: sql.SALES_MART_SQL,
    marts.order_totals: sql.ORDER_TOTALS_SQL,
    sales.star_sales_cube: sql.SALES_CUBE_SQL,
    sales.monthly_product_line_sales: sql.MONTHLY_PRODUCT_LINE_SALES_SQL,
    sales.top_products_by_country: sql.TOP_PRODUCTS_SQL,
    sales.sales_target_attainment: sql.TARGET_ATTAINMENT_SQL,
    stock.forecast_accuracy: sql.FORECAST_ACCURACY_SQL,
    stock.inventory_cover: sql.INVENTORY_COVER_SQL,
    stock.stockout_spells: sql.STOCKOUT_PERIODS_SQL,
    products.return_rates: sql.RETURN_RATES_SQL,
    products.product_abc_classes: sql.ABC_CLASSES_SQL,
    products.product_pairs: sql.PRODUCT_PAIRS_SQL,
    customers.retailer_cohorts: sql.RETAILER_COHORTS_SQL,
    staff.training_satisfaction: sql.TRAINING_SATISFACTION_SQL,
    staff.staff_hierarchy: sql.STAFF_HIERARCHY_SQL,
    staff.staff_hierarchy_bridge: sql.STAFF_BRIDGE_SQL,
    staff.manager_sales_rollup: sql.TEAM_SALES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(rough_results, rough_dir, job):
    assert_tables_equal(
        rough_results[job].result(), run_sql(REFERENCE_SQL[job], rough_dir)
    )


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, rough_dir
):
    for input_dir in (rough_dir, str(data_dir / "sf0.1")):
        exact = run_sql(sql.SORTED_LINE_VALUES_SQL, input_dir).to_pydict()
        revenues = dict(zip(*exact.values()))
        estimates = products.line_value_quantiles(spark, input_dir).collect()
        assert len(estimates) == len(revenues)
        for row in estimates:
            values = revenues[row.product_line_code]
            assert row.line_count == len(values)
            for name, quantile in products.QUANTILES.items():
                lower_rank = bisect_left(values, row[name])
                upper_rank = bisect_right(values, row[name])
                assert lower_rank < upper_rank
                assert lower_rank <= (quantile + 0.002) * len(values) + 1
                assert upper_rank >= (quantile - 0.002) * len(values) - 1


def test_quantile_beyond_double_precision_is_exact(spark, rough_dir, tmp_path):
    for name in ("product", "code_list"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{rough_dir}/{name}.parquet")
    order_line = (
        1,
        1,
        None,
        2_000_000_011,
        0.0,
        0.0,
        123_456.7891,
        datetime(2024, 1, 1),
    )
    write_extract(spark, tmp_path, "order_details", [order_line])
    (row,) = products.line_value_quantiles(spark, tmp_path).collect()
    assert row.p50 == row.p99 == 2_000_000_011 * Decimal("123456.7891")


def test_buyer_count_estimates_are_within_five_percent(spark, data_dir, rough_dir):
    for input_dir in (rough_dir, str(data_dir / "sf0.1")):
        rows = customers.estimate_active_buyers(spark, input_dir).collect()
        estimates = {row.month_start: row for row in rows}
        exact_rows = run_sql(sql.EXACT_ACTIVE_BUYERS_SQL, input_dir).to_pylist()
        assert len(estimates) == len(exact_rows)
        for expected in exact_rows:
            estimate = estimates[expected["month_start"]]
            assert estimate.order_count == expected["order_count"]
            for name in ("buyers_month", "buyers_12_months"):
                assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_stockout_periods_span_years_and_end_at_gaps(spark, tmp_path):
    rng = random.Random(12)
    csv_lines = [
        f"{year},{month},{product},{int(rng.random() < product / 40)}"
        for product in range(30)
        for year in (-1, 0, 1, 2, 4)
        for month in range(1, 13)
        if rng.random() >= product % 3 / 10
    ]
    rows = [
        ("stock.csv", line_no, "inventory_level", text)
        for line_no, text in enumerate(csv_lines)
    ]
    write_extract(spark, tmp_path, "csv_line", rows)
    assert_matches_sql(
        stock.stockout_spells(spark, tmp_path), sql.STOCKOUT_PERIODS_SQL, tmp_path
    )


def test_sales_mart_overwrites_only_requested_year_partition(
    spark, rough_dir, warehouse
):
    marts.sales_mart(spark, rough_dir, target=warehouse.root.path)
    paths_before = set(warehouse.snapshot().paths(marts.SALES_MART))
    mart = marts.sales_mart(spark, rough_dir, target=warehouse.root.path, years=[2023])

    (replaced_path,) = paths_before.difference(
        warehouse.snapshot().paths(marts.SALES_MART)
    )
    assert replaced_path.endswith("order_year=2023")
    assert_matches_sql(mart, sql.SALES_MART_SQL, rough_dir)


@pytest.mark.parametrize(
    "job", [sales.top_products_by_country, stock.inventory_cover, products.return_rates]
)
def test_report_plans_avoid_unscalable_operators(spark, rough_dir, many_tasks, job):
    plan = get_executed_plan(job(spark, rough_dir))
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert operator not in plan
