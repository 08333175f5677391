"""Streaming resolution of order-to-buyer references, including late-arriving buyers."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup, matching
from starwright.operators.versions import latest
from starwright.storage.merge import MergeBatch, merge
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction
from starwright.streaming.follower import ExtractStreamer, filter_by_extract

BUYER_LINK = "Buyer_Link"
BUYER_ARRIVAL = "Buyer_Arrival"

_BUYER = "retailer_contact_code"


def track_buyer_links(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Store each order on arrival and resolve its buyer reference once the buyer is available.

    `link_state` is 'none' if the buyer code is null, 'unresolved' until the buyer arrives, 'late'
    if the buyer was first extracted after the order's current version, and 'resolved' otherwise.
    """
    streamer = ExtractStreamer(spark, source_dir, **options)
    stream_df = streamer.interleave("order_header", "retailer_contact")
    return streamer.run("buyer_links", stream_df, _link_buyers_batch).read(BUYER_LINK)


def _link_buyers_batch(rows: DataFrame, change: Transaction, scratch: Scratch) -> None:
    contacts = filter_by_extract(rows, "retailer_contact").selectExpr(
        _BUYER, "extracted_at AS contact_extracted_at"
    )
    buyers_batch = MergeBatch(_get_first_arrivals(contacts), _BUYER, scratch)
    merge(change, BUYER_ARRIVAL, buyers_batch, _get_first_arrivals)

    headers_df = filter_by_extract(rows, "order_header").selectExpr(
        "order_number", _BUYER, "extracted_at AS order_extracted_at"
    )
    orders_batch = MergeBatch(_get_latest_orders(headers_df), "order_number", scratch)

    def find_affected_rows(existing_df: DataFrame) -> DataFrame:
        arrivals_df = buyers_batch.rows.withColumnRenamed(
            "contact_extracted_at", "arrival"
        )
        candidates_df = buyers_batch.near(existing_df)
        stale_df = lookup(
            candidates_df, arrivals_df, _BUYER, keys_like=candidates_df
        ).filter(
            "arrival IS NOT NULL AND (contact_extracted_at <= arrival) IS NOT TRUE"
        )
        return orders_batch.find_in(existing_df).unionByName(stale_df.drop("arrival"))

    pending_df = orders_batch.rows
    if (existing_df := change.take_files(BUYER_LINK, find_affected_rows)) is not None:
        pending_df = scratch.stage(
            _get_latest_orders(
                pending_df.unionByName(existing_df.select(*pending_df.columns))
            )
        )
    matching_buyers_df = scratch.stage(
        matching(change.read(BUYER_ARRIVAL), pending_df, _BUYER)
    )
    linked_df = lookup(
        pending_df, matching_buyers_df, _BUYER, keys_like=pending_df
    ).selectExpr(
        "*",
        f"""CASE WHEN {_BUYER} IS NULL THEN 'none'
                 WHEN contact_extracted_at IS NULL THEN 'unresolved'
                 WHEN contact_extracted_at > order_extracted_at THEN 'late'
                 ELSE 'resolved' END AS link_state""",
        """CASE link_state
                WHEN 'late' THEN datediff(date(contact_extracted_at), date(order_extracted_at))
                WHEN 'resolved' THEN 0 END AS days_waited""",
    )
    change.append(BUYER_LINK, linked_df.repartitionByRange("order_number"))


def _get_first_arrivals(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy(_BUYER).agg(
        F.min("contact_extracted_at").alias("contact_extracted_at")
    )


def _get_latest_orders(orders_df: DataFrame) -> DataFrame:
    return latest(orders_df, "order_number", "order_extracted_at")
