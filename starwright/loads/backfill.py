"""Backfill jobs that replay the extract history as a sequence of incremental loads.

Each load ingests the rows extracted since the previous one and commits before the next begins.
Unlike a full rebuild, links keep pointing to the version that was latest when they were resolved.
Each job accepts the keyword arguments of `backfill`.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import wall_clock
from starwright.operators.joins import lookup
from starwright.plans.incremental import IncrementalLoad, incremental_load
from starwright.plans.model import LOAD_TIME_COLUMN, Sources, StarModel, Table
from starwright.storage.warehouse import Snapshot, Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import MANAGER_LINK, WHOLESALE
from starwright.wholesale.schedule import LOAD_TIMES, split_into_loads
from starwright.wholesale.vocabulary import VOCABULARY

REPORTING_LINE = Table(
    "Reporting_Line",
    source="staff.sales_staff",
    derive=lambda staff: staff.select(
        "sales_staff_code", "manager_code", "extracted_at"
    ),
    natural_key=("SALES_STAFF_id",),
    order_by=("extracted_at",),
    columns=("SALES_STAFF_id", "MANAGER_id"),
)

RETAILER_VERSION = Table(
    "Retailer_Version",
    source="crm.retailer",
    natural_key=("RETAILER_id",),
    order_by=("extracted_at",),
    columns=("RETAILER_id", "RETAILER_MR_id", "COMPANY_name", "RETAILER_TYPE_id"),
)

# Narrow dimensions without lookups, so no rows are dropped by a join.
HISTORY_MODEL = StarModel(
    VOCABULARY,
    tables=(REPORTING_LINE, RETAILER_VERSION),
    links=(
        replace(
            MANAGER_LINK, table=REPORTING_LINE.name, foreign_table=REPORTING_LINE.name
        ),
    ),
)


def backfill(
    name: str,
    model: StarModel,
    extracts: Extracts,
    run_load: Callable[[IncrementalLoad, Sources], None],
    *,
    target: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
    strict: bool = False,
) -> Snapshot:
    """Call `run_load` once per load time, skipping loads already committed under this `name`."""
    warehouse = Warehouse(extracts.spark, target)
    checkpoint_key = f"backfill/{name}"
    for load_time, sources in split_into_loads(extracts.source, load_times):
        if load_time.isoformat() > warehouse.snapshot().notes.get(checkpoint_key, ""):
            with incremental_load(model, warehouse, load_time, strict=strict) as load:
                run_load(load, sources)
                load.change.notes[checkpoint_key] = load_time.isoformat()
    return warehouse.snapshot()


def append_order_details(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Append order lines incrementally, continuing the surrogate key sequence.

    Existing rows are unchanged and links are left unresolved.
    """

    def run_load(load: IncrementalLoad, sources: Sources) -> None:
        load.create("Order_Details")
        load.append("Order_Details", sources)

    snapshot = backfill(
        "order_lines", WHOLESALE, Extracts(spark, source_dir), run_load, **options
    )
    return snapshot.read("Order_Details")


def link_late_products(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Append products and order lines, resolving links to late-arriving products in each load.

    Returns each line's keys, the load that inserted it and the load that resolved its link.
    """

    def run_load(load: IncrementalLoad, sources: Sources) -> None:
        load.append("Product", sources)
        load.relink()
        load.append("Order_Details", sources, link=True)

    snapshot = backfill(
        "linked_lines", WHOLESALE, Extracts(spark, source_dir), run_load, **options
    )
    load_times = F.array(*map(wall_clock, options.get("load_times", LOAD_TIMES)))
    load_number = F.array_position(load_times, F.col(LOAD_TIME_COLUMN)).cast("int")
    products = snapshot.read("Product").select(
        "SK_PRODUCT_id", load_number.alias("product_in")
    )
    order_lines = snapshot.read("Order_Details").withColumn("loaded_in", load_number)
    return lookup(
        order_lines, products, "SK_PRODUCT_id", keys_like=order_lines
    ).selectExpr(
        "SK_ORDER_DETAIL_id",
        "ORDER_DETAIL_id",
        "PRODUCT_id",
        "SK_PRODUCT_id",
        "loaded_in",
        "IF(SK_PRODUCT_id > 0, greatest(loaded_in, product_in), NULL) AS resolved_in",
    )


def link_managers(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Append all staff versions, resolving the self-referencing manager link in each load."""

    def run_load(load: IncrementalLoad, sources: Sources) -> None:
        load.append(REPORTING_LINE.name, sources)
        load.relink()

    snapshot = backfill(
        "managers", HISTORY_MODEL, Extracts(spark, source_dir), run_load, **options
    )
    return snapshot.read(REPORTING_LINE.name)


def append_retailer_changes(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Append only new and changed retailers, and flag the latest version of each as current."""

    def run_load(load: IncrementalLoad, sources: Sources) -> None:
        load.append_changes(RETAILER_VERSION.name, sources)

    snapshot = backfill(
        "retailers", HISTORY_MODEL, Extracts(spark, source_dir), run_load, **options
    )
    versions = snapshot.read(RETAILER_VERSION.name)
    latest_keys = versions.groupBy("RETAILER_id").agg(
        F.max("SK_RETAILER_id").alias("newest")
    )
    return lookup(versions, latest_keys, "RETAILER_id").selectExpr(
        *versions.columns, "SK_RETAILER_id = newest AS is_current"
    )
