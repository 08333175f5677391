"""Anomaly checks for product returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_iso_date
from starwright.functions.numbers import total
from starwright.operators.joins import inner_join, lookup
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts


def return_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order lines with more units returned than sold, or a return dated before the order."""
    extracts = Extracts(spark, source_dir)
    returns_df = views.get_valid_returns(extracts["returned_item"]).select(
        "order_detail_code",
        "return_quantity",
        parse_iso_date("return_date").alias("return_day"),
    )
    # Few lines are returned, so filter to those with a semi join before looking up their orders.
    return_keys_df = extracts["returned_item"].select("order_detail_code").distinct()
    details_df = extracts["order_details"]
    returned_lines_df = views.order_lines(details_df).join(
        return_keys_df, "order_detail_code", "semi"
    )
    lines_df = lookup(
        returned_lines_df, views.orders(extracts), "order_number", keys_like=details_df
    )
    return (
        inner_join(
            returns_df,
            lines_df,
            "order_detail_code",
            keys_like=extracts["returned_item"],
        )
        .groupBy(
            "order_detail_code", F.col("quantity").cast("bigint").alias("quantity")
        )
        .agg(
            F.count("*").alias("return_count"),
            total("return_quantity").alias("returned_quantity"),
            F.expr("count_if(return_day < order_day) AS early_returns"),
        )
        .selectExpr(
            "order_detail_code",
            "quantity",
            "return_count",
            "returned_quantity",
            "(returned_quantity > quantity) IS TRUE AS over_returned",
            "early_returns",
        )
        .filter("over_returned OR early_returns > 0")
    )
