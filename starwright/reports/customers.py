"""Retailer retention and active buyer reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_index_from_date
from starwright.functions.numbers import safe_divide
from starwright.operators.profile import SKETCH_BITS
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts


def retailer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for retailer cohorts defined by first order month.

    Both windows run over monthly aggregates, so partition size does not depend on order volume.
    """
    monthly_orders = (
        views.get_orders_with_location(Extracts(spark, source_dir))
        .filter("order_day IS NOT NULL AND retailer_code IS NOT NULL")
        .groupBy("retailer_code", F.trunc("order_day", "month").alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("retailer_code"))
        )
    )
    months_since = month_index_from_date("month") - month_index_from_date(
        "cohort_month"
    )
    # Every retailer is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_retailers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_orders.groupBy(
            "cohort_month", months_since.cast("int").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_retailers"), F.sum("orders").alias("order_count")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_retailers", "cohort_size"))
    )


def estimate_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct buyer count for each month and its trailing 12-month window.

    Orders are scanned once to build a HyperLogLog sketch per month. The trailing estimate is the
    union of the monthly sketches in the window.
    """
    monthly_sketches = (
        views.orders(Extracts(spark, source_dir))
        .filter("order_day IS NOT NULL")
        .groupBy(F.trunc("order_day", "month").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("retailer_contact_code", SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy(F.expr("add_months(month, age) AS month_start"))
        .agg(
            F.expr("max(orders) FILTER (WHERE age = 0) AS order_count"),
            F.expr(
                "max(hll_sketch_estimate(buyers)) FILTER (WHERE age = 0) AS buyers_month"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyers_12_months"),
        )
        .filter("order_count IS NOT NULL")
    )
