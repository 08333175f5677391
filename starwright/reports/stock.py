"""Forecast accuracy, inventory cover and stockout reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import safe_divide, total
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts

COVER_MONTHS = 3
_PRODUCT_MONTH = ["product_number", "month_no"]


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's monthly volume forecast error against actual quantities sold."""
    extracts = Extracts(spark, source_dir)
    return (
        views.monthly_readings(extracts, "sales_forecast")
        .join(views.compute_monthly_demand(extracts), _PRODUCT_MONTH, "left")
        .groupBy("product_number")
        .agg(
            F.count("*").alias("month_count"),
            F.sum("expected_volume").alias("forecast_total"),
            total("quantity").alias("actual_total"),
            F.expr(
                "sum(abs(expected_volume - zeroifnull(quantity))) AS absolute_error"
            ),
        )
        .withColumn("relative_error", safe_divide("absolute_error", "actual_total"))
    )


def inventory_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return months of cover for each inventory count, based on trailing three-month sales."""
    extracts = Extracts(spark, source_dir)
    # Each month's sales contribute to the rolling total for that month and the next two.
    window_months = F.expr(f"sequence(month_no, month_no + {COVER_MONTHS - 1})")
    trailing_sales = (
        views.compute_monthly_demand(extracts)
        .withColumn("month_no", F.explode(window_months))
        .groupBy(*_PRODUCT_MONTH)
        .agg(F.sum("quantity").alias("sold"))
    )
    return (
        views.monthly_readings(extracts, "inventory_level")
        .join(trailing_sales, _PRODUCT_MONTH, "left")
        .select(
            "product_number",
            "inventory_year",
            "inventory_month",
            "inventory_count",
            F.zeroifnull("sold").alias("sold_3_months"),
            safe_divide(f"{COVER_MONTHS}L * inventory_count", "sold").alias(
                "months_of_cover"
            ),
        )
    )


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each run of consecutive months in which a product's inventory was zero or less.

    Uses gaps and islands: the month number minus the count of preceding stockout months is
    constant across a run and the restock month that ends it. Runs are first computed per product
    and year, limiting each window partition to twelve rows. Only runs that touch a year boundary
    then need to be merged across years.
    """
    year_window = Window.partitionBy("product_number", "inventory_year").orderBy(
        "month_no"
    )
    yearly_runs = (
        views.monthly_readings(Extracts(spark, source_dir), "inventory_level")
        .withColumn("months", F.expr("int(inventory_count <= 0)"))
        .withColumn(
            "run", F.expr("month_no + months") - F.sum("months").over(year_window)
        )
        .groupBy("product_number", "inventory_year", "run")
        .agg(
            F.expr("min(month_no) AS month_no"),
            F.expr("min(inventory_month) AS month"),
            F.expr("sum(months) AS months"),
            F.expr("any(inventory_count > 0) AS restocked"),
        )
        .filter("months > 0 OR month = 1")
    )
    cross_year_window = Window.partitionBy("product_number", "alone").orderBy(
        "month_no"
    )
    return (
        yearly_runs.withColumn(
            "alone", F.expr("IF(month = 1 OR month + months = 13, NULL, month_no)")
        )
        .withColumn(
            "run", F.expr("month_no + months") - F.sum("months").over(cross_year_window)
        )
        .groupBy("product_number", "alone", "run")
        .agg(
            F.expr("min(inventory_year) AS start_year"),
            F.expr("min_by(month, month_no) AS start_month"),
            F.expr("int(sum(months)) AS month_count"),
            F.expr("any(restocked) AS restocked"),
        )
        .filter("month_count > 0")
        .drop("alone", "run")
    )
