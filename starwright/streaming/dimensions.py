"""Streaming upserts of out-of-order records into tables with one row per product or site."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.reconcile import Reconciliation, merge_sides, union_sides
from starwright.operators.versions import latest
from starwright.plans.prepare import rejected_table_name
from starwright.storage.merge import MergeBatch, merge
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction
from starwright.streaming.follower import ExtractStreamer
from starwright.wholesale import views
from starwright.wholesale.extracts import validate_extract
from starwright.wholesale.model import SITES
from starwright.wholesale.vocabulary import VOCABULARY

CURRENT_PRODUCT = "Current_Product"
RECONCILED_SITE = "Reconciled_Site"
LATEST_STOCK = "Latest_Stock"


def current_products(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Upsert the latest valid version of each product. Invalid or stale rows never overwrite it."""
    deduplicate = partial(latest, key="PRODUCT_id", order_by="extracted_at")

    def upsert_batch(rows: DataFrame, txn: Transaction, scratch: Scratch) -> None:
        validation = validate_extract("product", rows)
        txn.append(rejected_table_name(CURRENT_PRODUCT), validation.rejected())
        typed_df = VOCABULARY.rename(validation.typed())
        columns = [
            *VOCABULARY.keep_vetted(typed_df).columns,
            "product_type_code",
            "extracted_at",
        ]
        products_df = deduplicate(typed_df.select(*columns))
        merge(
            txn,
            CURRENT_PRODUCT,
            MergeBatch(products_df, "PRODUCT_id", scratch),
            deduplicate,
        )

    streamer = ExtractStreamer(spark, source_dir, **options)
    return streamer.run("products", streamer.stream("product"), upsert_batch).read(
        CURRENT_PRODUCT
    )


def reconcile_sites(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Reconcile each retailer site whenever a record arrives from either source system.

    Conflicts are flagged and do not fail the job. The stored table also retains each source's
    record in the `sales` and `crm` columns.
    """

    def upsert_batch(rows: DataFrame, txn: Transaction, scratch: Scratch) -> None:
        sales_df, crm_df = (
            rows.filter(F.col("source_db") == db).drop("source_db")
            for db in SITES.sides
        )
        sites_df = _merge_sites(
            union_sides(sales_df, crm_df, SITES.key, tuple(SITES.sides))
        )
        merge(
            txn, RECONCILED_SITE, MergeBatch(sites_df, SITES.key, scratch), _merge_sites
        )

    streamer = ExtractStreamer(spark, source_dir, **options)
    snapshot = streamer.run("sites", streamer.stream("retailer_site"), upsert_batch)
    return snapshot.read(RECONCILED_SITE).drop(*SITES.sides)


def latest_stock(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Upsert each product's inventory count for its latest month, quarantining malformed lines."""

    def upsert_batch(rows: DataFrame, txn: Transaction, scratch: Scratch) -> None:
        malformed_df = views.validate_feed(rows, "inventory_level").rejected()
        txn.append(rejected_table_name(LATEST_STOCK), malformed_df)
        readings = views.readings(rows, "inventory_level").selectExpr(
            "*", "1L AS reading_count"
        )
        stock_batch = MergeBatch(
            _aggregate_latest_stock(readings), "product_number", scratch
        )
        merge(txn, LATEST_STOCK, stock_batch, _aggregate_latest_stock)

    streamer = ExtractStreamer(spark, source_dir, **options)
    snapshot = streamer.run("stock", streamer.stream("csv_line"), upsert_batch)
    return snapshot.read(LATEST_STOCK).drop("file_name", "line_no")


def _merge_sites(rows: DataFrame) -> DataFrame:
    reconciliation = Reconciliation(merge_sides(rows.select(SITES.key, *SITES.sides)))
    status_expr = """CASE WHEN crm IS NULL THEN 'sales_only' WHEN sales IS NULL THEN 'crm_only'
                     WHEN conflict_count > 0 THEN 'conflict' ELSE 'agreed' END"""
    return reconciliation.pairs.select(
        "*",
        *reconciliation.values(),
        reconciliation.conflict_count().alias("conflict_count")
    ).withColumn("status", F.expr(status_expr))


def _aggregate_latest_stock(readings: DataFrame) -> DataFrame:
    sort_columns = (
        "inventory_year",
        "inventory_month",
        "file_name",
        "line_no",
        "inventory_count",
    )
    return (
        readings.groupBy("product_number")
        .agg(
            F.max(F.struct(*sort_columns)).alias("last"),
            F.sum("reading_count").alias("readings"),
        )
        .selectExpr("product_number", "last.*", "readings AS reading_count")
    )
