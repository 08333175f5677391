"""The business terms that reports, audits and models share, each defined once.

A job pays only for the columns and joins that it goes on to use. Building a view computes nothing,
except that joining or deduplicating large tables samples the key column to find the hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import (
    month_index,
    month_index_from_date,
    parse_iso_date,
)
from starwright.functions.numbers import total
from starwright.operators.columns import prevent_filter_pushdown
from starwright.operators.joins import lookup
from starwright.operators.skew import deduplicate_by_key
from starwright.operators.validation import Validation
from starwright.operators.versions import latest
from starwright.plans.prepare import reconcile_source
from starwright.wholesale.extracts import (
    Extracts,
    feed_fields,
    natural_key,
    validate_extract,
)
from starwright.wholesale.model import SITES
from starwright.wholesale.schemas import READING_FIELDS
from starwright.wholesale.vocabulary import VOCABULARY

AMOUNT_TYPE = "decimal(38,4)"


def get_latest_records(extracts: Extracts, name: str) -> DataFrame:
    """The most recently extracted row of each key of a versioned extract, unvalidated."""
    return latest(extracts[name], natural_key(name), "extracted_at")


def order_lines(order_details: DataFrame) -> DataFrame:
    """The distinct order lines that fit, in warehouse types, with their `revenue`.

    Revenue is quantity times the rounded price paid, and 0 if either is missing.
    """
    validation = validate_extract("order_details", order_details)
    distinct = deduplicate_by_key(
        validation.accepted(), "order_detail_code", keys_like=order_details
    )
    lines = validation.typed(distinct)
    return lines.withColumn(
        "revenue", F.expr("coalesce(quantity * unit_sale_price, 0)")
    )


def get_valid_returns(returned_item: DataFrame) -> DataFrame:
    """The distinct returns that fit. Different returns may share a code."""
    return validate_extract("returned_item", returned_item).accepted().distinct()


def orders(extracts: Extracts) -> DataFrame:
    """The current version of each order, with its `order_day` if the date is readable."""
    return (
        get_latest_records(extracts, "order_header")
        .withColumn("order_day", parse_iso_date("order_date"))
        .drop("order_date", "extracted_at")
    )


def sites(extracts: Extracts) -> DataFrame:
    """The shops on which the sales and CRM databases do not conflict."""
    return reconcile_source(SITES, extracts.source).merged()


def get_orders_with_location(extracts: Extracts) -> DataFrame:
    """`orders` with the `retailer_code` and `country_code` of their site, null if unknown."""
    places = sites(extracts).select(
        "retailer_site_code", "retailer_code", "country_code"
    )
    headers = extracts["order_header"]
    return lookup(orders(extracts), places, "retailer_site_code", keys_like=headers)


def dated_lines(extracts: Extracts, headers: DataFrame | None = None) -> DataFrame:
    """The order lines that have a day, with the columns of `headers`, by default `orders`."""
    headers = orders(extracts) if headers is None else headers
    details = extracts["order_details"]
    lines = lookup(order_lines(details), headers, "order_number", keys_like=details)
    return lines.filter("order_day IS NOT NULL")


def compute_monthly_demand(extracts: Extracts) -> DataFrame:
    """The `quantity` and `line_count` sold of each product in each `month_no` with lines."""
    return (
        dated_lines(extracts)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number", month_index_from_date("order_day").alias("month_no"))
        .agg(total("quantity").alias("quantity"), F.count("*").alias("line_count"))
    )


def products(extracts: Extracts) -> DataFrame:
    """Each product's current `product_name` and `product_line_code`, null if it has no line."""
    types = extracts.source("sales.product_type")
    return lookup(
        get_latest_records(extracts, "product"), types, "product_type_code"
    ).select("product_number", "product_name", "product_line_code")


def validate_feed(csv_lines: DataFrame, feed: str) -> Validation:
    """The lines of a feed, each well formed or not. Any field may be missing."""
    return VOCABULARY.validate(feed_fields(csv_lines, feed))


def readings(csv_lines: DataFrame, feed: str) -> DataFrame:
    """A feed's complete, well-formed lines for real months, with their place in the files."""
    year, month, quantity = READING_FIELDS[feed]
    return (
        prevent_filter_pushdown(validate_feed(csv_lines, feed).typed())
        .select("product_number", year, month, quantity, "file_name", "line_no")
        .dropna()
        .filter(F.col(month).between(1, 12))
    )


def monthly_readings(extracts: Extracts, feed: str) -> DataFrame:
    """One reading per product and `month_no`: a later line corrects an earlier one."""
    year, month, _ = READING_FIELDS[feed]
    month_no = month_index(F.col(year), F.col(month))
    numbered = readings(extracts["csv_line"], feed).withColumn("month_no", month_no)
    place = ["file_name", "line_no"]
    return latest(numbered, ["product_number", "month_no"], place).drop(*place)
