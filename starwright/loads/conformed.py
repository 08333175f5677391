"""Build conformed dimensions from tables that exist in both the sales and CRM databases."""

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.model import ReconciledSource
from starwright.plans.prepare import conflicts_table_name, reconcile_source
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import COUNTRIES, SITES


def conformed_retailer_site(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Return one row per retailer site in either database.

    Conflicts are quarantined, or fail the job if `strict` is set.
    """
    return _conform(SITES, Extracts(spark, source_dir), target, strict)


def conformed_country(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Return one row per country, with the columns of both sources.

    Conflicts are quarantined, or fail the job if `strict` is set.
    """
    return _conform(COUNTRIES, Extracts(spark, source_dir), target, strict)


def _conform(
    source_spec: ReconciledSource, extracts: Extracts, target: str | None, strict: bool
) -> DataFrame:
    reconciliation = reconcile_source(source_spec, extracts.source)
    if strict:
        reconciliation.require_no_conflicts(source_spec.name)
    warehouse = Warehouse(extracts.spark, target)
    warehouse.store(conflicts_table_name(source_spec.name), reconciliation.conflicts())
    return reconciliation.merged()
