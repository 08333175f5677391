"""Audits of overlapping source records: conflicting values and duplicates under different keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.operators.columns import union_with_label
from starwright.operators.grouping import group_linked_records
from starwright.operators.similarity import fuzzy_join
from starwright.plans.prepare import reconcile_source
from starwright.storage.scratch import Scratch
from starwright.wholesale import views
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import COUNTRIES, SITES
from starwright.wholesale.schemas import DATABASE_TABLES


def site_agreement(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count per column the sites where the two databases agree, conflict or only one has a value.

    With `strict`, the job fails on the first conflicting column.
    """
    reconciliation = reconcile_source(SITES, Extracts(spark, source_dir).source)
    if strict:
        reconciliation.require_no_conflicts(SITES.name)
    return reconciliation.agreement()


def conflicting_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every site or country value that conflicts between the two databases.

    Columns are reported under their extract names, since that is where they must be corrected.
    """
    extracts = Extracts(spark, source_dir)
    conflicts_by_entity = {}
    for spec in (SITES, COUNTRIES):
        extract_column_names = DATABASE_TABLES[
            spec.sides["crm"].source
        ].extract_columns()
        conflicts_by_entity[spec.name] = (
            reconcile_source(spec, extracts.source)
            .conflict_cells()
            .withColumnRenamed(spec.key, "natural_key")
            .replace(extract_column_names, subset="column_name")
        )
    return union_with_label("entity", conflicts_by_entity)


def unkeyed_site_matches(
    spark: SparkSession, source_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match sites that appear to be stored under different codes in the two databases.

    Only codes present in a single database are compared. A pair matches if country and postal zone
    are equal and the edit distance between the streets, ignoring case and surrounding spaces, is
    at most `max_edits`.
    """
    pairs_df = reconcile_source(SITES, Extracts(spark, source_dir).source).pairs
    unmatched_df = Scratch(spark).stage(
        pairs_df.filter("sales IS NULL OR crm IS NULL")
        .selectExpr("crm IS NULL AS in_sales", "coalesce(sales, crm) AS site")
        .select(
            "in_sales",
            "site.retailer_site_code",
            "site.country_code",
            "site.postal_zone",
            normalize_text("site.address1").alias("street"),
        )
        .filter("street != ''")
    )
    sales_df, crm_df = (
        unmatched_df.filter(condition)
        .drop("in_sales")
        .withColumnRenamed("retailer_site_code", alias)
        for condition, alias in (
            ("in_sales", "sales_site_code"),
            ("NOT in_sales", "crm_site_code"),
        )
    )
    matches_df = fuzzy_join(
        sales_df, crm_df, ["country_code", "postal_zone"], "street", max_edits
    )
    return matches_df.select("sales_site_code", "crm_site_code", "edit_distance")


def duplicate_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the contact codes that refer to the same person, so that they can be merged.

    Contacts match on email address, ignoring case and surrounding spaces, or on both fax and last
    name. Empty values never match.
    """
    contacts_df = views.get_latest_records(
        Extracts(spark, source_dir), "retailer_contact"
    )
    match_keys = [
        F.nullif(normalize_text("e_mail"), F.lit("")),
        F.expr("IF(fax != '' AND last_name != '', struct(fax, last_name), NULL)"),
    ]
    return group_linked_records(
        contacts_df, "retailer_contact_code", match_keys, Scratch(spark)
    )
