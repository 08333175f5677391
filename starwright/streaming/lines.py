"""Streaming jobs for order lines and their returns."""

from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.numbers import total
from starwright.operators.joins import lookup
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.incremental import IncrementalLoad
from starwright.plans.model import LOAD_TIME_COLUMN
from starwright.storage.merge import MergeBatch
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction
from starwright.streaming.follower import ExtractStreamer, filter_by_extract
from starwright.wholesale import views
from starwright.wholesale.model import WHOLESALE
from starwright.wholesale.views import AMOUNT_TYPE

DAILY_SALES = "Daily_Sales"
COUNTED_LINE = "Counted_Line"
REFUND = "Refund"
REFUNDABLE_LINE = "Refundable_Line"

# A return matches an order line only if their extract timestamps fall within this window.
RETURN_WINDOW = (
    "extracted_at - line_extracted_at BETWEEN INTERVAL -60 DAYS AND INTERVAL 180 DAYS"
)


def load_order_details(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Append each order line exactly once, even if it is duplicated or arrives late.

    Lines are validated, assigned surrogate keys and have their foreign keys resolved. The Product
    dimension is loaded first if it is not in the warehouse yet.
    """
    streamer = ExtractStreamer(spark, source_dir, **options)
    if "Product" not in streamer.warehouse.snapshot():
        sources = streamer.extracts.source
        StarSchemaBuilder(
            WHOLESALE, sources, streamer.warehouse, _utc_now(), only=["Product"]
        ).run()

    def append_batch(rows: DataFrame, change: Transaction, scratch: Scratch) -> None:
        lines_batch = MergeBatch(
            WHOLESALE.vocabulary.rename(rows.distinct()), "ORDER_DETAIL_id", scratch
        )
        new_lines_df = lines_batch.unseen(change, "Order_Details")
        load = IncrementalLoad(WHOLESALE, change, _utc_now(), scratch)
        load.append("Order_Details", lambda _: new_lines_df, link=True)

    snapshot = streamer.run(
        "order_details", streamer.stream("order_details"), append_batch
    )
    return snapshot.read("Order_Details").drop(LOAD_TIME_COLUMN)


def daily_sales(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Incrementally aggregate line count, quantity and revenue by order day and order method.

    Orders are read once, at job startup. The keys of processed lines are stored for deduplication,
    so duplicates are never double-counted and late-arriving lines still update their day's totals.
    """
    streamer = ExtractStreamer(spark, source_dir, **options)
    group_columns = ["order_day", "order_method_code"]
    measures = ["line_count", "quantity", "revenue"]

    def aggregate_batch(rows: DataFrame, change: Transaction, scratch: Scratch) -> None:
        lines_df = views.order_lines(rows).selectExpr(
            "order_detail_code",
            "order_number",
            "1L AS line_count",
            "quantity",
            "revenue",
        )
        lines_batch = MergeBatch(lines_df, "order_detail_code", scratch)
        new_lines_df = lines_batch.unseen(change, COUNTED_LINE)
        enriched_df = lookup(
            new_lines_df, orders_df, "order_number", keys_like=lines_batch.rows
        )
        sales_df = enriched_df.select(*group_columns, *measures)
        if DAILY_SALES in change:
            sales_df = sales_df.unionByName(change.read(DAILY_SALES))
        totals_df = sales_df.groupBy(*group_columns).agg(
            *(total(name).alias(name) for name in measures)
        )
        change.replace(DAILY_SALES, totals_df)
        change.append(COUNTED_LINE, new_lines_df.select("order_detail_code"))

    with Scratch(spark) as job_scratch:
        orders_df = job_scratch.stage(
            views.orders(streamer.extracts).select("order_number", *group_columns)
        )
        return streamer.run(
            "daily_sales", streamer.stream("order_details"), aggregate_batch
        ).read(DAILY_SALES)


def match_returns(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Store each return on arrival and compute its refund once its order line is available."""
    streamer = ExtractStreamer(spark, source_dir, **options)
    stream_df = streamer.interleave("returned_item", "order_details")
    return (
        streamer.run("refunds", stream_df, _match_returns_batch)
        .read(REFUND)
        .select(
            "return_code",
            "order_detail_code",
            "return_quantity",
            "matched",
            "product_number",
            "refund",
        )
    )


def _match_returns_batch(
    rows: DataFrame, change: Transaction, scratch: Scratch
) -> None:
    join_key = "order_detail_code"
    incoming_lines_df = views.order_lines(
        filter_by_extract(rows, "order_details")
    ).selectExpr(
        join_key,
        "product_number",
        "unit_sale_price",
        "extracted_at AS line_extracted_at",
    )
    lines_batch = MergeBatch(incoming_lines_df, join_key, scratch)
    change.append(REFUNDABLE_LINE, lines_batch.unseen(change, REFUNDABLE_LINE))

    returns_batch = MergeBatch(
        views.get_valid_returns(filter_by_extract(rows, "returned_item")),
        "return_code",
        scratch,
    )

    def find_affected_rows(existing_df: DataFrame) -> DataFrame:
        return returns_batch.find_in(existing_df).unionByName(
            lines_batch.find_in(existing_df.filter("NOT matched"))
        )

    pending_df = returns_batch.rows
    if (existing_df := change.take_files(REFUND, find_affected_rows)) is not None:
        pending_df = pending_df.unionByName(
            existing_df.select(*pending_df.columns)
        ).distinct()
    pending_batch = MergeBatch(pending_df, join_key, scratch)
    matching_lines_df = scratch.stage(
        pending_batch.find_in(change.read(REFUNDABLE_LINE))
    )
    joined_df = lookup(
        pending_batch.rows,
        matching_lines_df,
        join_key,
        RETURN_WINDOW,
        keys_like=pending_batch.rows,
    )
    refunds_df = joined_df.selectExpr(
        *pending_df.columns,
        "line_extracted_at IS NOT NULL AS matched",
        "product_number",
        f"CAST(return_quantity * unit_sale_price AS {AMOUNT_TYPE}) AS refund",
    )
    change.append(REFUND, refunds_df)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
