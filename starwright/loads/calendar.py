"""Build the date dimension from the date strings in orders and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_iso_date
from starwright.operators.joins import lookup
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts


def date_dimension(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write Calendar with order and return counts for each day from first to last valid date."""
    extracts = Extracts(spark, source_dir)
    orders = views.orders(extracts).selectExpr(
        "order_day AS calendar_day", "true AS is_order"
    )
    returns = extracts["returned_item"].distinct()

    with Scratch(spark) as scratch:
        daily_counts = scratch.stage(
            orders.union(returns.select(parse_iso_date("return_date"), F.lit(False)))
            .filter("calendar_day IS NOT NULL")
            .groupBy("calendar_day")
            .agg(
                F.expr("count_if(is_order) AS orders"),
                F.expr("count_if(NOT is_order) AS returns"),
            )
        )
        # Valid dates have four-digit years, so the sequence has fewer than four million days.
        days = daily_counts.selectExpr(
            "sequence(min(calendar_day), max(calendar_day)) AS days"
        ).select(F.explode("days").alias("calendar_day"))
        calendar = lookup(days, daily_counts, "calendar_day").selectExpr(
            "int(replace(string(calendar_day), '-', '')) AS date_key",
            "calendar_day",
            "year(calendar_day) AS calendar_year",
            "quarter(calendar_day) AS calendar_quarter",
            "month(calendar_day) AS calendar_month",
            "weekofyear(calendar_day) AS iso_week",
            "weekday(calendar_day) + 1 AS iso_weekday",
            "zeroifnull(orders) AS order_count",
            "zeroifnull(returns) AS return_count",
        )
        return Warehouse(spark, target).store("Calendar", calendar)
