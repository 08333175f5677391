"""Change history and point-in-time queries over the record versions in the extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.operators.timeline import as_of_lookup, build_validity_periods
from starwright.operators.versions import (
    diff_snapshots,
    latest,
    get_latest_with_version_count,
)
from starwright.plans.keys import assign_keys
from starwright.plans.prepare import conform
from starwright.storage.scratch import Scratch
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import PRODUCT, WHOLESALE
from starwright.wholesale.schedule import FIRST_LOAD, LOAD_TIME, filter_by_extract_time


def current_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each contact's latest record, unmodified, and the number of extracts it appears in."""
    contacts = Extracts(spark, source_dir)["retailer_contact"]
    return get_latest_with_version_count(
        contacts, "retailer_contact_code", "extracted_at"
    )


def staff_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return SCD Type 2 validity periods for each staff member's position, branch and manager."""
    return build_validity_periods(
        Extracts(spark, source_dir)["sales_staff"],
        key="sales_staff_code",
        time="extracted_at",
        tracked=["position_en", "sales_branch_code", "manager_code"],
    )


def contact_changes(
    spark: SparkSession, source_dir: str, *, since: datetime = FIRST_LOAD
) -> DataFrame:
    """Return a cell-level diff of the current contacts against those extracted before `since`."""
    contacts = Extracts(spark, source_dir)["retailer_contact"]
    key_column = "retailer_contact_code"
    time_column = "extracted_at"
    previous_snapshot = latest(
        filter_by_extract_time(contacts, None, since), key_column, time_column
    )
    value_columns = [
        name for name in contacts.columns if name not in (key_column, time_column)
    ]
    return diff_snapshots(
        previous_snapshot,
        latest(contacts, key_column, time_column),
        key_column,
        value_columns,
    )


def link_lines_as_of_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each order line to the Product version in effect at the line's extract time.

    Margins computed from this link use the historical production cost rather than the latest.
    Versions that are dropped or rejected from the dimension never take effect.
    """
    extracts = Extracts(spark, source_dir)
    scratch = Scratch(spark)
    conformed = conform(WHOLESALE, PRODUCT, extracts.source)
    product_dim = assign_keys(
        WHOLESALE, PRODUCT, conformed, LOAD_TIME, scratch, carry=["extracted_at"]
    ).rows.selectExpr(
        "PRODUCT_id AS product_number",
        "extracted_at AS version_extracted_at",
        "SK_PRODUCT_id AS version",
        "PRODUCT_PRODUCTION_COST_money",
    )
    latest_keys = product_dim.groupBy("product_number").agg(
        F.max("version").alias("newest")
    )
    versions = latest(
        product_dim, ["product_number", "version_extracted_at"], "version"
    )
    order_details = extracts["order_details"]
    return as_of_lookup(
        views.order_lines(order_details).select(
            "order_detail_code", "product_number", "extracted_at"
        ),
        lookup(versions, latest_keys, "product_number", keys_like=product_dim),
        key="product_number",
        time="extracted_at",
        valid_from="version_extracted_at",
        scratch=scratch,
        keys_like=order_details,
    ).selectExpr(
        "order_detail_code",
        "product_number",
        "IF(product_number IS NULL, NULL, zeroifnull(version)) AS SK_PRODUCT_id",
        "version_extracted_at",
        "PRODUCT_PRODUCTION_COST_money",
        "(version < newest) IS TRUE AS is_superseded",
    )
