"""Repair jobs for a stored star schema: reloads, quarantine replay and late-arriving dimensions."""

from collections.abc import Collection
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import wall_clock
from starwright.loads.backfill import backfill
from starwright.loads.tables import load_tables
from starwright.operators.columns import union_all, union_with_label
from starwright.operators.joins import lookup
from starwright.operators.validation import Validation
from starwright.plans.incremental import (
    IncrementalLoad,
    Repair,
    incremental_load,
    inferred_table_name,
)
from starwright.plans.inspection import measure_tables
from starwright.plans.model import LOAD_TIME_COLUMN, Sources
from starwright.plans.prepare import rejected_table_name
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import WHOLESALE
from starwright.wholesale.schedule import LOAD_TIME, REPLAY_TIME

REPLAYED_FACTS = ("Order_Details", "Returns", "Sales_Target")


def reload_tables(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str,
    tables: Collection[str],
    load_time: datetime = LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Drop `tables`, load all missing tables, and re-resolve the foreign keys that reference them.

    Returns each table's metrics and its action: `reloaded`, `relinked` or `kept` (unchanged).
    """
    warehouse = Warehouse(spark, target)
    with incremental_load(WHOLESALE, warehouse, load_time, strict=strict) as load:
        load.drop(tables)
        reloaded = load.load_absent(Extracts(spark, source_dir).source)
    relinked = [
        link.table for link in WHOLESALE.links if link.foreign_table in reloaded
    ]
    table_name = F.col("table_name")
    action = F.when(table_name.isin(reloaded), "reloaded").when(
        table_name.isin(relinked), "relinked"
    )
    return measure_tables(WHOLESALE, warehouse.snapshot()).select(
        table_name,
        action.otherwise("kept").alias("action"),
        "stored_rows",
        "links_unresolved",
        "link_sum",
        "loaded_at",
    )


def replay_quarantine(
    warehouse: Warehouse,
    tables: Collection[str],
    load_time: datetime,
    repair: Repair = Validation.without_misfits,
) -> DataFrame:
    """Apply `repair` to the tables' rejected rows and load them. The default nulls invalid values.

    Returns each row's outcome: `loaded` at `load_time` with its new keys, or `held` in quarantine.
    """
    with incremental_load(WHOLESALE, warehouse, load_time) as load:
        for name in tables:
            load.replay_rejected(name, repair)

    def get_outcomes(name: str) -> DataFrame:
        table = WHOLESALE.table(name)
        stored_df = warehouse.read(name)
        natural_key = (
            F.col(table.natural_key[0]).try_cast("bigint").alias("natural_key")
        )
        product_key_sql = (
            "SK_PRODUCT_id"
            if "SK_PRODUCT_id" in WHOLESALE.link_columns(name)
            else "NULL"
        )
        loaded_df = stored_df.filter(
            F.col(LOAD_TIME_COLUMN) == wall_clock(load_time)
        ).select(
            natural_key,
            F.lit("loaded").alias("outcome"),
            F.col(table.surrogate_key).alias("surrogate_key"),
            LOAD_TIME_COLUMN,
            F.expr(f"bigint({product_key_sql}) AS SK_PRODUCT_id"),
            sum(F.isnull(column).cast("int") for column in stored_df.columns).alias(
                "null_cells"
            ),
        )
        rejected_df = warehouse.read(rejected_table_name(name)).select(
            natural_key, F.lit("held").alias("outcome")
        )
        return union_all([loaded_df, rejected_df], pad=True)

    return union_with_label("table_name", {name: get_outcomes(name) for name in tables})


def load_and_replay(
    spark: SparkSession,
    source_dir: str,
    *,
    replay_time: datetime = REPLAY_TIME,
    repair: Repair = Validation.without_misfits,
    **options: Any,
) -> DataFrame:
    """Load order lines, returns and sales targets, then repair and replay their rejected rows."""
    snapshot = load_tables(Extracts(spark, source_dir), *REPLAYED_FACTS, **options)
    warehouse = Warehouse(spark, snapshot.root.path)
    return replay_quarantine(warehouse, REPLAYED_FACTS, replay_time, repair)


def complete_products(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Backfill products and order lines, creating inferred members for late-arriving products.

    Each line's foreign key resolves immediately, and an inferred member is completed when its
    product arrives. Returns Product with each row's `member_state` (`regular`, `inferred` or
    `completed`) and the number of order lines that reference it.
    """

    def load_batch(load: IncrementalLoad, sources: Sources) -> None:
        load.complete_members("Product", sources)
        load.append("Order_Details", sources, link=True)
        load.infer_members("Product")
        load.relink()

    model = WHOLESALE.only("Order_Details")
    join_key = "SK_PRODUCT_id"
    snapshot = backfill(
        "placeholders", model, Extracts(spark, source_dir), load_batch, **options
    )
    states_df = snapshot.read(inferred_table_name("Product")).selectExpr(
        join_key, "IF(completed, 'completed', 'inferred') AS member_state"
    )
    line_counts_df = (
        snapshot.read("Order_Details")
        .groupBy(join_key)
        .agg(F.count("*").alias("detail_rows"))
    )
    members_df = lookup(
        lookup(snapshot.read("Product"), states_df, join_key), line_counts_df, join_key
    )
    return members_df.fillna({"member_state": "regular", "detail_rows": 0})
