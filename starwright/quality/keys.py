"""Audits of natural key uniqueness and referential integrity between sources."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.columns import union_with_label
from starwright.operators.integrity import (
    check_referential_integrity,
    find_duplicate_keys,
)
from starwright.operators.joins import lookup
from starwright.wholesale import views
from starwright.wholesale.extracts import VERSIONED_DIMENSIONS, Extracts, natural_key

# Foreign keys that the load keeps as natural keys. Each references its target's first column.
UNLINKED_REFERENCES = {
    "order_details": {"order_number": "sales.order_header"},
    "returned_item": {
        "order_detail_code": "sales.order_details",
        "return_reason_code": "sales.return_reason",
    },
    "sales_target_data": {"retailer_code": "crm.retailer"},
    "staff_record": {
        "sales_staff_code": "staff.sales_staff",
        "course_code": "staff.course",
        "satisfaction_type_code": "staff.satisfaction_type",
    },
}


def repeated_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report natural keys with multiple rows, classified as duplicates, versions or conflicts."""
    extracts = Extracts(spark, source_dir)
    return extracts.report(
        ("order_details", "order_header", "returned_item", *VERSIONED_DIMENSIONS),
        lambda name: find_duplicate_keys(
            extracts[name], natural_key(name), "extracted_at"
        ),
    )


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and orphaned values in each foreign key that the load does not validate."""
    extracts = Extracts(spark, source_dir)

    def check_references(extract: str) -> DataFrame:
        checks = {}
        for column, source in UNLINKED_REFERENCES[extract].items():
            target_df = extracts.source(source)
            checks[column] = check_referential_integrity(
                extracts[extract], column, target_df, target_df.columns[0]
            )
        return union_with_label("column_name", checks)

    return extracts.report(list(UNLINKED_REFERENCES), check_references)


def underivable_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose site differs from the buyer's, or whose branch differs from the seller's.

    The load drops both columns as derivable, which loses information for these orders.
    """
    extracts = Extracts(spark, source_dir)
    buyers_df = views.get_latest_records(extracts, "retailer_contact").selectExpr(
        "retailer_contact_code", "retailer_site_code AS buyer_site"
    )
    sellers_df = views.get_latest_records(extracts, "sales_staff").selectExpr(
        "sales_staff_code", "sales_branch_code AS seller_branch"
    )
    headers_df = extracts["order_header"]
    orders_df = lookup(
        views.orders(extracts), buyers_df, "retailer_contact_code", keys_like=headers_df
    )
    return (
        lookup(orders_df, sellers_df, "sales_staff_code", keys_like=headers_df)
        .selectExpr(
            "order_number",
            """stack(2, 'retailer_site_code', retailer_site_code, buyer_site,
                        'sales_branch_code', sales_branch_code, seller_branch)
               AS (column_name, stated_code, derived_code)""",
        )
        .filter("stated_code IS NOT NULL AND NOT stated_code <=> derived_code")
        .selectExpr(
            "*", "IF(derived_code IS NULL, 'underivable', 'differs') AS finding"
        )
    )
