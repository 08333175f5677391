"""Test the wholesale load jobs against their reference SQL."""

from datetime import datetime

import pytest

from starwright.errors import ConflictError, InvalidValueError, MissingColumnError
from starwright.loads import (
    backfill,
    conformed,
    sql,
    stages,
    tables,
)
from starwright.loads.current_orders import CURRENT_ORDER_TABLE, merge_orders
from tests.support import assert_matches_sql, assert_rows, frame


@pytest.mark.parametrize(
    "job, error, message",
    [
        (conformed.conformed_country, ConflictError, "country.country_en"),
        (
            conformed.conformed_retailer_site,
            ConflictError,
            "retailer_site.retailer_code",
        ),
        (
            tables.dim_return_reason,
            InvalidValueError,
            "RETURN_REASON_id .* missing_key",
        ),
    ],
)
def test_strict_mode_error_names_invalid_column(
    spark, rough_dir, tmp_path, job, error, message
):
    with pytest.raises(error, match=message):
        job(spark, rough_dir, target=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_rejects_sales_targets_missing_redundant_column(spark, rough_dir, tmp_path):
    targets_df = spark.read.parquet(f"{rough_dir}/sales_target_data.parquet").drop(
        "retailer_name"
    )
    targets_df.write.parquet(str(tmp_path / "sales_target_data.parquet"))
    with pytest.raises(MissingColumnError, match="retailer_name"):
        stages.unlinked_targets(spark, str(tmp_path))


def test_backfill_is_idempotent(spark, rough_dir, warehouse):
    backfill.append_order_details(spark, rough_dir, target=warehouse.root.path)
    rerun_df = backfill.append_order_details(
        spark, rough_dir, target=warehouse.root.path
    )
    assert_matches_sql(rerun_df, sql.APPENDED_DETAILS_SQL, rough_dir)


def test_merge_orders_handles_out_of_order_and_replayed_batches(spark, warehouse):
    def make_batch(*rows):
        dated_rows = [
            (number, name, datetime(2024, 1, day)) for number, name, day in rows
        ]
        return frame(
            spark,
            "order_number bigint, name string, extracted_at timestamp_ntz",
            dated_rows,
        )

    first_batch = make_batch((1, "a", 2), (1, "a", 2), (2, "b", 5))
    for batch in (
        first_batch,
        make_batch((1, None, 3), (2, "stale", 1), (3, "c", 4)),
        first_batch,
    ):
        merge_orders(warehouse, batch)
    merged_df = warehouse.read(CURRENT_ORDER_TABLE).selectExpr(
        "order_number", "name", "day(first_extracted_at)", "inserted_by", "written_by"
    )
    assert_rows(merged_df, [(1, None, 2, 1, 2), (2, "b", 1, 1, 1), (3, "c", 4, 2, 2)])
