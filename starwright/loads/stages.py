"""Individual load stages, run on full tables to inspect the effect of each transformation.

Use these to debug a stored table by examining the intermediate rows between source and warehouse.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.nulls import normalize_nulls_sql
from starwright.operators.columns import (
    drop_required_columns,
    exclude_columns,
    normalize_nulls,
    rename_columns,
)
from starwright.operators.joins import inner_join
from starwright.operators.links import add_unresolved_link
from starwright.plans.incremental import incremental_load
from starwright.plans.prepare import (
    ReconciledSources,
    conform,
    join_lookups,
    reconcile_source,
    add_load_time,
)
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import (
    ORDERS,
    RETAILER,
    SALES_TARGET,
    SITES,
    WHOLESALE,
    with_full_name,
)
from starwright.wholesale.schedule import LOAD_TIME
from starwright.wholesale.schemas import SCRATCH_COLUMNS
from starwright.wholesale.vocabulary import VOCABULARY

# Sentinel strings that represent a missing retailer name in the sales targets.
NULL_NAME_TOKENS = ("", "NA", "N/A")


def targets_with_normalized_nulls(
    spark: SparkSession, source_dir: str, *, tokens: Collection[str] = NULL_NAME_TOKENS
) -> DataFrame:
    """Replace NaN and null tokens in sales targets with null, and count replacements per row."""
    targets_df = Extracts(spark, source_dir)["sales_target_data"]
    nulled_count_sql = " + ".join(
        f"int({field.name} IS NOT NULL AND {normalize_nulls_sql(field, tokens)} IS NULL)"
        for field in targets_df.schema
    )
    return normalize_nulls(
        targets_df.selectExpr("*", f"{nulled_count_sql} AS cells_nulled"), tokens
    )


def sites_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return reconciled sites with their source database in `found_in`: 'sales', 'crm', 'both'."""
    found_in_sql = "CASE WHEN crm IS NULL THEN 'sales' WHEN sales IS NULL THEN 'crm' ELSE 'both' END"
    reconciliation = reconcile_source(SITES, Extracts(spark, source_dir).source)
    return reconciliation.merged(F.expr(found_in_sql).alias("found_in"))


def targets_without_retailer_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the redundant retailer name column from sales targets, raising if it is missing."""
    targets_df = Extracts(spark, source_dir).source(SALES_TARGET.source)
    return drop_required_columns(targets_df, SALES_TARGET.drop, SALES_TARGET.source)


def targets_with_renamed_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the sales targets' generic `id` column so the shared column mapping can match it."""
    targets_df = Extracts(spark, source_dir).source(SALES_TARGET.source)
    return rename_columns(targets_df, SALES_TARGET.rename)


def orders_without_derivable_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the site, branch and any scratch columns from order headers."""
    headers_df = Extracts(spark, source_dir).source(ORDERS.source)
    return exclude_columns(headers_df, [*ORDERS.exclude, *SCRATCH_COLUMNS])


def orders_with_sales_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join orders to all matching sales staff rows, keeping both sides of overlapping columns."""
    extracts = Extracts(spark, source_dir)
    headers_df = extracts["order_header"]
    return inner_join(
        headers_df, extracts["sales_staff"], "sales_staff_code", keys_like=headers_df
    )


def flattened_retailers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retailers joined to their five lookup tables, before renaming and validation."""
    sources = ReconciledSources(
        WHOLESALE, [RETAILER], Extracts(spark, source_dir).source
    )
    return join_lookups(RETAILER, sources)


def contacts_with_full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return contacts with the derived full name column."""
    return with_full_name(Extracts(spark, source_dir)["retailer_contact"])


def renamed_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename staff columns to their warehouse names. Unmapped columns pass through."""
    return VOCABULARY.rename(Extracts(spark, source_dir)["sales_staff"])


def products_with_mapped_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename product columns to their warehouse names and drop unmapped columns."""
    return VOCABULARY.keep_vetted(
        VOCABULARY.rename(Extracts(spark, source_dir)["product"])
    )


def conformed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders after the column count and name checks, with values still raw."""
    return conform(WHOLESALE, ORDERS, Extracts(spark, source_dir).source)


def returns_with_load_time(
    spark: SparkSession, source_dir: str, *, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Cast valid returned items to warehouse types and add the load timestamp."""
    return add_load_time(
        Extracts(spark, source_dir).validate("returned_item").typed(), load_time
    )


def orders_with_unresolved_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return conformed orders with an unresolved foreign key for each non-null staff or contact."""
    orders_df = conformed_orders(spark, source_dir)
    for link in WHOLESALE.links_from(ORDERS.name):
        orders_df = add_unresolved_link(orders_df, link.column)
    return orders_df


def unlinked_targets(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Create Sales_Target, typed by column suffix, and load it without resolving foreign keys."""
    warehouse = Warehouse(spark, target)
    with incremental_load(WHOLESALE, warehouse, load_time) as load:
        load.create(SALES_TARGET.name)
        load.append(SALES_TARGET.name, Extracts(spark, source_dir).source)
    return warehouse.read(SALES_TARGET.name)
