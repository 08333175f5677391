"""Denormalized data marts at order line and order grain."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_iso_date
from starwright.operators.joins import lookup
from starwright.operators.sizing import repartition_for_grouping, shuffle_partitions
from starwright.operators.skew import deduplicate_by_key
from starwright.storage.warehouse import Warehouse
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.views import AMOUNT_TYPE

SALES_MART = "Sales_Mart"


def sales_mart(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    years: Collection[int | None] | None = None,
) -> DataFrame:
    """Write one row per order line with its order, product, retailer and returned quantity.

    The table is partitioned by order year, with a null partition for lines without an order date.
    If `years` is given, only those partitions are overwritten; a None entry selects the null
    partition.
    """
    extracts = Extracts(spark, source_dir)
    product_lines = extracts.source("sales.product_line")
    products = lookup(views.products(extracts), product_lines, "product_line_code")
    orders = views.get_orders_with_location(extracts)
    details = extracts["order_details"]
    lines = lookup(
        _lines_with_returns(extracts), orders, "order_number", keys_like=details
    )
    mart = lookup(lines, products, "product_number", keys_like=details).selectExpr(
        "order_detail_code",
        "order_number",
        "order_day",
        "product_number",
        "product_name",
        "product_line_en AS product_line",
        "sales_staff_code",
        "retailer_code",
        "country_code",
        "bigint(quantity) AS quantity",
        f"CAST(revenue AS {AMOUNT_TYPE}) AS revenue",
        "zeroifnull(returned_quantity) AS returned_quantity",
        "year(order_day) AS order_year",
    )
    with Warehouse(spark, target).transaction() as txn:
        txn.replace_partitions(SALES_MART, mart, "order_year", years)
    return txn.read(SALES_MART)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate lines and returns for each order in `order_header`, including those without lines.

    Lines are pre-aggregated with a salt hashed from the product number, which spreads a skewed
    order across many tasks. Each product gets a single salt value, so the partial distinct product
    counts can be summed.
    """
    extracts = Extracts(spark, source_dir)
    sum_exprs = {
        "quantity": "quantity",
        "revenue": "revenue",
        "return_count": "return_count",
        "returned_quantity": "returned_quantity",
        "refund": "returned_quantity * unit_sale_price",
    }
    lines = _lines_with_returns(extracts).filter("order_number IS NOT NULL")
    salt = F.pmod(F.xxhash64("product_number"), F.lit(shuffle_partitions(lines)))
    partial_totals = (
        repartition_for_grouping(
            lines.withColumn("share", salt), "order_number", "share"
        )
        .groupBy("order_number", "share")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_number").alias("product_count"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
            F.max("last_return_day").alias("last_return_day"),
        )
    )
    measures = ("line_count", "product_count", *sum_exprs)
    per_order = (
        repartition_for_grouping(partial_totals, "order_number")
        .groupBy("order_number")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("last_return_day").alias("last_return_day"),
        )
    )
    order_numbers = extracts["order_header"].select("order_number")
    distinct_orders = deduplicate_by_key(
        order_numbers, "order_number", keys_like=order_numbers
    )
    return distinct_orders.join(per_order, "order_number", "left").selectExpr(
        "order_number",
        *(f"zeroifnull({name}) AS {name}" for name in measures),
        "last_return_day",
    )


def _lines_with_returns(extracts: Extracts) -> DataFrame:
    """Join order lines to their returns, pre-aggregated per line to avoid join fan-out.

    The join key is unique on both sides, and a plain join reuses the shuffle that made it unique.
    """
    line_returns = (
        views.get_valid_returns(extracts["returned_item"])
        .groupBy("order_detail_code")
        .agg(
            F.count("*").alias("return_count"),
            F.sum("return_quantity").alias("returned_quantity"),
            F.max(parse_iso_date("return_date")).alias("last_return_day"),
        )
    )
    return views.order_lines(extracts["order_details"]).join(
        line_returns, "order_detail_code", "left"
    )
