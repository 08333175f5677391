"""Tests for jobs under cluster-scale query plans: no broadcast joins, and salted hot keys."""

import pytest

from starwright.loads import backfill, history, tables
from starwright.loads import sql as load_sql
from starwright.operators import joins, skew
from starwright.quality import feeds, returns
from starwright.quality import sql as quality_sql
from starwright.reports import marts, products
from starwright.reports import sql as report_sql
from starwright.streaming import links
from starwright.streaming import sql as stream_sql
from tests.support import MULTI_PARTITION_CONF, assert_tables_equal, configured, run_sql

REFERENCE_SQL = {
    tables.fact_orders: load_sql.ORDERS_SQL,
    backfill.link_late_products: load_sql.LATE_PRODUCT_LINKS_SQL,
    tables.fact_order_details: load_sql.ORDER_DETAILS_SQL,
    tables.fact_sales_target: load_sql.SALES_TARGET_SQL,
    tables.fact_sales_forecast: load_sql.SALES_FORECAST_SQL,
    history.link_lines_as_of_arrival: load_sql.LINKS_AS_OF_ARRIVAL_SQL,
    marts.sales_mart: report_sql.SALES_MART_SQL,
    products.product_pairs: report_sql.PRODUCT_PAIRS_SQL,
    returns.return_anomalies: quality_sql.RETURN_ANOMALIES_SQL,
    links.track_buyer_links: stream_sql.BUYER_LINKS_SQL,
}


@pytest.fixture(scope="module")
def salted_results(spark, rough_dir, side_by_side):
    """Run each job with skew thresholds low enough to trigger salting on the dirty extracts."""
    salted_keys = set()

    def salted_spy(left, right, key, pieces, salt):
        salted_keys.add(key)
        return skew.salted(left, right, key, pieces, salt)

    with configured(spark, MULTI_PARTITION_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MAX_SAMPLE_SHARE", 1.0)
        patch.setattr(skew, "MIN_SAMPLED_ROWS", 5)
        patch.setattr(skew, "shuffle_partitions", lambda _: 100)
        patch.setattr(joins, "salted", salted_spy)
        results = side_by_side(
            "salted_results", lambda job: job(spark, rough_dir).toArrow()
        )
    assert salted_keys
    return results


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(salted_results, rough_dir, job):
    assert_tables_equal(
        salted_results[job].result(), run_sql(REFERENCE_SQL[job], rough_dir)
    )


@pytest.mark.parametrize(
    "job, column",
    [(products.return_rates, "unit_cost"), (feeds.feed_file_report, "line_text")],
)
def test_largest_table_is_scanned_once(spark, rough_dir, many_tasks, job, column):
    plan = job(spark, rough_dir)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in node and column in node for node in plan.splitlines()) == 1
