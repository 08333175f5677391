"""Revenue reports by territory, country, product line, month and salesperson."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_index_from_date
from starwright.functions.numbers import safe_divide, total
from starwright.loads.tables import load_tables
from starwright.operators.columns import union_all
from starwright.operators.joins import lookup
from starwright.operators.sizing import is_broadcastable
from starwright.operators.versions import latest
from starwright.storage.warehouse import Snapshot
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts


def star_sales_cube(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load the sales tables of the star schema and compute `sales_cube` from them.

    Keyword arguments are passed to `load_tables`.
    """
    extracts = Extracts(spark, source_dir)
    return sales_cube(load_tables(extracts, "Order_Details", "Orders", **options))


def sales_cube(snapshot: Snapshot) -> DataFrame:
    """Aggregate a snapshot's line count and revenue by territory and product line, with subtotals.

    `grain` distinguishes a rolled-up dimension from an unknown value, since both are null.
    """
    details = snapshot.read("Order_Details")
    headers = snapshot.read("Orders")
    with_revenue = details.withColumn(
        "revenue", F.expr("QUANTITY_number * UNIT_SALE_PRICE_money")
    )
    lines = latest(with_revenue, "ORDER_DETAIL_id", "SK_ORDER_DETAIL_id")
    orders = latest(headers, "ORDER_TABLE_id", "SK_ORDER_TABLE_id")
    staff = snapshot.read("Sales_Staff").selectExpr(
        "SK_SALES_STAFF_id", "TERRITORY_name AS territory"
    )
    products = snapshot.read("Product").selectExpr(
        "SK_PRODUCT_id", "PRODUCT_LINE_name AS product_line"
    )
    orders = lookup(orders, staff, "SK_SALES_STAFF_id", keys_like=headers)
    territories = orders.select("ORDER_TABLE_id", "territory")

    with_territory = lookup(lines, territories, "ORDER_TABLE_id", keys_like=details)
    sales = with_territory.selectExpr(
        "territory", "SK_PRODUCT_id", "1L AS line_count", "revenue"
    )
    sums = [total(name).alias(name) for name in ("line_count", "revenue")]
    if not is_broadcastable(products):
        # Pre-aggregating by product is high-cardinality, so it only pays off when the join would
        # otherwise shuffle the order lines.
        sales = sales.groupBy("territory", "SK_PRODUCT_id").agg(*sums)
    dims = ["territory", "product_line"]
    cells = lookup(sales, products, "SK_PRODUCT_id").groupBy(*dims).agg(*sums)
    grain = F.expr(
        "array('both', 'territory', 'product_line')[int(grouping_id())] AS grain"
    )
    subtotals = cells.groupingSets([dims, ["territory"], ["product_line"]], *dims).agg(
        grain, *sums
    )
    # Use a global aggregate because a grouping set returns no total row for empty input.
    grand_total = cells.agg(F.lit("total").alias("grain"), *sums)
    return union_all([subtotals, grand_total], pad=True).select(
        "grain", *dims, "line_count", "revenue"
    )


def monthly_product_line_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly revenue and gross profit per product line.

    Also includes year-to-date revenue and the revenue for the same month of the prior year.
    """
    extracts = Extracts(spark, source_dir)
    sums = [total(name).alias(name) for name in ("revenue", "gross_profit")]
    per_product = (
        views.dated_lines(extracts)
        .withColumn("gross_profit", F.expr("quantity * (unit_sale_price - unit_cost)"))
        .groupBy("product_number", F.trunc("order_day", "month").alias("month_start"))
        .agg(*sums)
    )
    ytd_window = Window.partitionBy("product_line_code", F.year("month_start"))
    yoy_window = Window.partitionBy("product_line_code").orderBy(
        month_index_from_date("month_start")
    )
    return (
        lookup(per_product, views.products(extracts), "product_number")
        .groupBy("product_line_code", "month_start")
        .agg(*sums)
        .withColumn(
            "revenue_ytd", F.sum("revenue").over(ytd_window.orderBy("month_start"))
        )
        .withColumn(
            "revenue_year_before",
            F.sum("revenue").over(yoy_window.rangeBetween(-12, -12)),
        )
    )


def top_products_by_country(
    spark: SparkSession, source_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top `places` products by revenue for each country and year.

    Ties are broken by ascending product number.
    """
    extracts = Extracts(spark, source_dir)
    rank_window = Window.partitionBy("country_code", "order_year").orderBy(
        F.desc("revenue"), "product_number"
    )
    return (
        views.dated_lines(extracts, views.get_orders_with_location(extracts))
        .filter("country_code IS NOT NULL AND product_number IS NOT NULL")
        .groupBy(
            "country_code", F.year("order_day").alias("order_year"), "product_number"
        )
        .agg(total("revenue").alias("revenue"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("country_code", "order_year", "place", "product_number", "revenue")
    )


def sales_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly revenue to target per salesperson, including months with only one of them."""
    extracts = Extracts(spark, source_dir)
    actuals = views.dated_lines(extracts).selectExpr(
        "sales_staff_code",
        "year(order_day) AS sales_year",
        "month(order_day) AS sales_month",
        "revenue",
    )
    targets = (
        extracts.validate("sales_target_data")
        .typed()
        .selectExpr(
            "sales_staff_code",
            "sales_year",
            "sales_period AS sales_month",
            "sales_target",
        )
        .dropna()
        .filter("sales_month BETWEEN 1 AND 12")
    )
    return (
        actuals.filter("sales_staff_code IS NOT NULL")
        .unionByName(targets, allowMissingColumns=True)
        .groupBy("sales_staff_code", "sales_year", "sales_month")
        .agg(total("revenue").alias("revenue"), F.sum("sales_target").alias("target"))
        .withColumn("attainment", safe_divide("revenue", "target"))
    )
