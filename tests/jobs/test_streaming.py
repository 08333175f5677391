"""Continuous loads give the same tables however the rows arrive, and survive a stop."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starwright.storage.warehouse import Warehouse
from starwright.streaming import dimensions, lines, links, sql
from tests.support import assert_matches_sql, assert_rows, run_sql, write_extract

# Each job with its statement and the extracts that it follows.
STREAM_CASES = {
    lines.load_order_details: (sql.LINKED_LINES_SQL, ["order_details"]),
    lines.daily_sales: (sql.DAILY_SALES_SQL, ["order_details"]),
    lines.match_returns: (sql.REFUNDS_SQL, ["returned_item", "order_details"]),
    dimensions.current_products: (sql.CURRENT_PRODUCTS_SQL, ["product"]),
    dimensions.reconcile_sites: (sql.RECONCILED_SITES_SQL, ["retailer_site"]),
    dimensions.latest_stock: (sql.LATEST_STOCK_SQL, ["csv_line"]),
    links.track_buyer_links: (
        sql.BUYER_LINKS_SQL,
        ["order_header", "retailer_contact"],
    ),
}


def prepare_stream_input(rough_dir, inbox, followed):
    """Copy the extracts, holding back the files of the followed ones; returns how to send them."""

    def held_back(folder, names):
        return names if Path(folder).stem in followed else []

    def send(*parts):
        for file in (
            f"{name}.parquet/part-{part}.parquet" for name in followed for part in parts
        ):
            shutil.copy(Path(rough_dir, file), inbox / file)

    shutil.copytree(rough_dir, inbox, ignore=held_back)
    return send


@pytest.fixture(scope="module")
def streamed(spark, rough_dir, tmp_path_factory, side_by_side):
    """Each job's result before any file has come, and after two more runs with three batches."""
    base = tmp_path_factory.mktemp("streams")

    def run(job):
        inbox, target = (base / job.__name__ / name for name in ("inbox", "warehouse"))
        send = prepare_stream_input(rough_dir, inbox, STREAM_CASES[job][1])
        results = []
        for parts in [(), (2,), (0, 1)]:
            send(*parts)
            results.append(job(spark, str(inbox), target=str(target), batch_bytes=1))
        return results[0], results[-1]

    return side_by_side("streamed", run)


@pytest.mark.parametrize("job", STREAM_CASES)
def test_runs_and_batches_add_up_to_the_statement(streamed, rough_dir, job):
    (statement, _), (at_start, result) = STREAM_CASES[job], streamed[job].result()
    assert at_start.isEmpty()
    if job is lines.load_order_details:
        assert_rows(
            result.select("SK_ORDER_DETAIL_id"), zip(range(1, result.count() + 1))
        )
    assert_matches_sql(result.drop("SK_ORDER_DETAIL_id"), statement, rough_dir)


def test_a_waiting_return_is_priced_if_its_line_comes_within_the_window(
    spark, tmp_path
):
    sold = datetime(2024, 4, 1, 2)
    tick = timedelta(microseconds=1)
    earliest = sold - timedelta(days=60)
    latest = sold + timedelta(days=180)
    times = [earliest - tick, earliest, latest, latest + tick]
    returns = [(code, None, 7, None, 3, at) for code, at in enumerate(times)]
    write_extract(spark, tmp_path, "returned_item", returns)
    options = {"target": str(tmp_path / "warehouse")}
    assert_rows(
        lines.match_returns(spark, tmp_path, **options).select("matched"),
        [(False,)] * 4,
    )

    write_extract(
        spark, tmp_path, "order_details", [(7, 1, 1, 5, None, None, 1.00005, sold)]
    )
    refunds = lines.match_returns(spark, tmp_path, **options).select(
        "return_code", "refund"
    )
    assert_rows(refunds, enumerate([None, Decimal("3.0003"), Decimal("3.0003"), None]))


def test_a_waiting_order_follows_the_earliest_extract_of_its_buyer(spark, tmp_path):
    def link_state():
        result = links.track_buyer_links(
            spark, tmp_path, target=str(tmp_path / "warehouse")
        )
        return result.select("link_state", "days_waited")

    ordered = datetime(2024, 4, 1, 23)
    write_extract(
        spark, tmp_path, "order_header", [(1, None, None, 7, *[None] * 4, ordered)]
    )
    assert_rows(link_state(), [("unresolved", None)])
    for hours, expected in [(2, ("late", 1)), (0, ("resolved", 0))]:
        contact = (7, *[None] * 8, ordered + timedelta(hours=hours))
        write_extract(spark, tmp_path, "retailer_contact", [contact])
        assert_rows(link_state(), [expected])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_a_batch_that_is_delivered_again_counts_once(
    spark, rough_dir, warehouse, monkeypatch, published
):
    publish = Warehouse._publish

    def stop(self, change):
        if published:
            publish(self, change)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", stop)
        dimensions.latest_stock(
            spark, rough_dir, target=warehouse.root.path, batch_bytes=1
        )

    result = dimensions.latest_stock(spark, rough_dir, target=warehouse.root.path)
    assert_matches_sql(result, sql.LATEST_STOCK_SQL, rough_dir)
    malformed = warehouse.read("rejected/Latest_Stock").select("file_name", "line_no")
    assert run_sql(sql.MALFORMED_STOCK_LINES_SQL, rough_dir).num_rows > 0
    assert_matches_sql(malformed, sql.MALFORMED_STOCK_LINES_SQL, rough_dir)


def test_a_running_stream_picks_up_new_files_until_it_is_stopped(
    spark, rough_dir, warehouse
):
    inbox = Path(warehouse.root.path).with_name("inbox")
    send = prepare_stream_input(rough_dir, inbox, ["product"])
    waiting_room = inbox.with_name("waiting")
    send(0, 1, 2)
    (inbox / "product.parquet" / "part-2.parquet").rename(waiting_room)
    options = {"target": warehouse.root.path, "every": "200 milliseconds"}

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while warehouse.snapshot().notes.get("stream/products") != number:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(dimensions.current_products, spark, str(inbox), **options)
        try:
            wait_for_batch(0)
            waiting_room.rename(inbox / "product.parquet" / "part-2.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(running.result(), sql.CURRENT_PRODUCTS_SQL, rough_dir)
