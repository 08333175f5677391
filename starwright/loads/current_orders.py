"""Maintain a table with the current version of every order by upserting extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.storage.merge import MergeBatch, merge
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse

CURRENT_ORDER_TABLE = "Current_Order"
_MERGE_COUNT_KEY = f"merges/{CURRENT_ORDER_TABLE}"


def merge_orders(warehouse: Warehouse, order_header: DataFrame) -> int:
    """Upsert an extract into the current orders table and return the merge's sequence number.

    An order is replaced in full, and only by a row with a later `extracted_at`, so extracts can
    arrive out of order or be replayed. In addition to the source columns, the table has
    `first_extracted_at`, `inserted_by` (the merge that inserted the order) and `written_by` (the
    merge that last wrote it).
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        merge_number = txn.notes[_MERGE_COUNT_KEY] = (
            txn.notes.get(_MERGE_COUNT_KEY, 0) + 1
        )
        incoming = order_header.selectExpr(
            "*",
            f"{merge_number} AS written_by",
            f"{merge_number} AS inserted_by",
            "extracted_at AS first_extracted_at",
        )
        merge(
            txn,
            CURRENT_ORDER_TABLE,
            MergeBatch(_deduplicate_orders(incoming), "order_number", scratch),
            _deduplicate_orders,
        )
    return merge_number


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    first_seen_columns = ("inserted_by", "first_extracted_at")
    version = F.struct(
        *(c for c in orders.columns if c not in ("order_number", *first_seen_columns))
    )
    latest_version = F.max_by(version, F.struct("extracted_at", -F.col("written_by")))
    return (
        orders.groupBy("order_number")
        .agg(
            latest_version.alias("version"),
            *(F.min(name).alias(name) for name in first_seen_columns),
        )
        .select("order_number", "version.*", *first_seen_columns)
    )
