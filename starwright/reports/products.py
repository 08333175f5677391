"""Product reports: ABC classification, market basket pairs, return rates and revenue quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import safe_divide, total
from starwright.operators.baskets import find_frequent_pairs
from starwright.operators.joins import inner_join, lookup
from starwright.operators.ordering import SortedRows
from starwright.storage.scratch import Scratch
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.views import AMOUNT_TYPE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the line count divided by this value.
QUANTILE_ACCURACY = 2000

# Amounts below this have at most 15 significant digits, so a double holds them without loss.
MAX_EXACT_DOUBLE = 10**11


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A for the top 80%, B the next 15% and C the rest."""
    scratch = Scratch(spark)
    product_revenue, metrics = scratch.stage_measured(
        views.order_lines(Extracts(spark, source_dir)["order_details"])
        .groupBy("product_number")
        .agg(total("revenue").alias("revenue"))
        .filter("product_number IS NOT NULL AND revenue > 0"),
        revenue=total("revenue"),
    )
    ranking = SortedRows(
        product_revenue, [F.desc("revenue"), "product_number"], scratch
    )
    preceding_revenue_x100 = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    total_revenue = F.lit(metrics["revenue"])
    abc_class = (
        F.when(preceding_revenue_x100 < total_revenue * 80, "A")
        .when(preceding_revenue_x100 < total_revenue * 95, "B")
        .otherwise("C")
    )
    return ranking.with_columns(
        {
            "place": ranking.row_number(),
            "cumulative_revenue": ranking.running_sum("revenue"),
        }
    ).withColumn("abc_class", abc_class)


def product_pairs(
    spark: SparkSession, source_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    lines = Extracts(spark, source_dir).validate("order_details").accepted()
    basket_items = lines.selectExpr("order_number AS basket", "product_number AS item")
    return find_frequent_pairs(basket_items, min_orders, Scratch(spark)).toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", "lift"
    )


def return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute units returned per product line and reason as a fraction of the line's units sold."""
    extracts = Extracts(spark, source_dir)
    reason_window = Window.partitionBy("order_detail_code").orderBy(
        "return_reason_code"
    )
    line_returns = (
        views.get_valid_returns(extracts["returned_item"])
        .groupBy("order_detail_code", "return_reason_code")
        .agg(
            F.count("*").alias("return_count"),
            total("return_quantity").alias("returned_quantity"),
        )
        .withColumn("is_further_reason", F.row_number().over(reason_window) > 1)
    )
    # Order lines are scanned once. To avoid double counting, a line with several return reasons
    # contributes its sold quantity only to the first.
    sums = [
        total(name).alias(name)
        for name in ("sold", "return_count", "returned_quantity")
    ]
    per_product = (
        views.order_lines(extracts["order_details"])
        .join(line_returns, "order_detail_code", "left")
        .withColumn("sold", F.expr("IF(is_further_reason, 0, quantity)"))
        .groupBy("product_number", "return_reason_code")
        .agg(*sums)
    )
    per_reason = (
        lookup(per_product, views.products(extracts), "product_number")
        .groupBy("product_line_code", "return_reason_code")
        .agg(*sums)
        .withColumn(
            "sold_quantity", F.sum("sold").over(Window.partitionBy("product_line_code"))
        )
        .filter("return_count > 0")
    )
    return lookup(
        per_reason, extracts.source("sales.return_reason"), "return_reason_code"
    ).select(
        "product_line_code",
        "return_reason_code",
        F.col("return_description_en").alias("reason"),
        "return_count",
        "returned_quantity",
        "sold_quantity",
        safe_divide("returned_quantity", "sold_quantity").alias("return_rate"),
    )


def line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order line revenue per product line.

    Each estimate is the revenue of an actual order line. The sketch uses doubles, so if an estimate
    is large enough to lose precision, a second pass looks up the exact decimal amount.
    """
    extracts = Extracts(spark, source_dir)
    details = extracts["order_details"]
    lines = lookup(
        views.order_lines(details),
        views.products(extracts),
        "product_number",
        keys_like=details,
    ).selectExpr("product_line_code", "revenue", "double(revenue) AS rough")
    sketch = F.percentile_approx(
        "rough", list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("at")
    estimates, metrics = Scratch(spark).stage_measured(
        lines.groupBy("product_line_code").agg(
            F.count("*").alias("line_count"), sketch
        ),
        too_large=F.expr(f"any(exists(at, value -> abs(value) >= {MAX_EXACT_DOUBLE}))"),
    )
    if metrics["too_large"]:
        exact = (
            f"max(revenue) FILTER (WHERE rough = at[{i}])"
            for i in range(len(QUANTILES))
        )
        estimates = (
            inner_join(lines, estimates, "product_line_code")
            .groupBy("product_line_code", "line_count")
            .agg(F.array(*map(F.expr, exact)).alias("at"))
        )
    amounts = (
        f"CAST(at[{i}] AS {AMOUNT_TYPE}) AS {name}" for i, name in enumerate(QUANTILES)
    )
    return estimates.selectExpr("product_line_code", "line_count", *amounts)
