"""Tests for full builds: output tables, rejected rows and warehouse state after a failure."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starwright.errors import (
    ConflictError,
    InvalidValueError,
    MissingColumnError,
    ModelError,
    ColumnCountError,
)
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.model import Link
from starwright.storage.warehouse import PENDING, Transaction
from tests.plans.shop import ITEM, MONDAY, SALE, SHOP_MODEL, TUESDAY, WEDNESDAY, sources
from tests.support import assert_rows

DIRTY_SOURCE_ROWS = {
    "sales": [(10, 7, "2"), (20, 7, "2.5"), (None, 8, "1")],
    "south": [(1, "Pen"), (2, "ink")],
}


def make_expected_sales(load_time):
    rows = [(10, 8, None, 3), (20, 7, 2, 2), (30, None, 1, None), (40, 9, 1, 0)]
    return [(key, load_time, *row) for key, row in enumerate(rows, start=1)]


def test_build_assigns_surrogate_and_foreign_keys_and_overwrites_tables(
    spark, warehouse
):
    StarSchemaBuilder(
        SHOP_MODEL, sources(spark, **DIRTY_SOURCE_ROWS), warehouse, MONDAY
    ).run()
    assert_rows(warehouse.read("Item"), [(1, MONDAY, 7, "ink")])
    assert_rows(warehouse.read("Sale"), [(1, MONDAY, 10, 7, 2, 1)])
    conflicts_df = warehouse.read("conflicts/kinds").select(
        "kind", "north.label", "south.label"
    )
    assert_rows(conflicts_df, [(1, "pen", "Pen")])
    rejected_df = warehouse.read("rejected/Sale").selectExpr(
        "UNITS_number", "inline(reasons)"
    )
    assert_rows(
        rejected_df,
        [("2.5", "UNITS_number", "not_whole"), ("1", "SALE_id", "missing_key")],
    )

    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, TUESDAY, strict=True).run()
    expected_items = [
        (1, TUESDAY, 7, "pen"),
        (2, TUESDAY, 7, "ink"),
        (3, TUESDAY, 8, "pen"),
    ]
    assert_rows(warehouse.read("Item"), expected_items)
    assert_rows(warehouse.read("Sale"), make_expected_sales(TUESDAY))
    assert warehouse.read("Sale").schema == SHOP_MODEL.schema("Sale")
    assert warehouse.read("rejected/Sale").isEmpty()


@pytest.mark.parametrize(
    "table, error", [("sales", InvalidValueError), ("south", ConflictError)]
)
def test_strict_build_fails_before_writing(spark, warehouse, table, error):
    dirty_sources = sources(spark, **{table: DIRTY_SOURCE_ROWS[table]})
    with pytest.raises(error):
        StarSchemaBuilder(
            SHOP_MODEL, dirty_sources, warehouse, MONDAY, strict=True
        ).run()
    assert not Path(warehouse.root.path).exists()


def test_source_schema_mismatch_leaves_existing_tables_unchanged(spark, warehouse):
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run()
    snapshot_before = warehouse.snapshot()
    transforms_by_error = {
        ColumnCountError: lambda df: df.drop("units"),
        MissingColumnError: lambda df: df.withColumnRenamed("units", "label"),
    }
    for error, transform in transforms_by_error.items():
        with pytest.raises(error):
            StarSchemaBuilder(
                SHOP_MODEL,
                lambda name: transform(sources(spark)(name)),
                warehouse,
                TUESDAY,
            ).run()
    assert warehouse.snapshot() is snapshot_before


def test_resumed_build_skips_committed_tables_and_discards_partial_writes(
    spark, warehouse, monkeypatch
):
    original_replace = Transaction.replace

    def crash_after_fact_write(transaction, name, *args):
        original_replace(transaction, name, *args)
        if name == "Sale":
            raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Transaction, "replace", crash_after_fact_write)
        StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run_resumably(
            "june"
        )
    assert "Sale" not in warehouse.snapshot()
    uncommitted_paths = [
        str(path) for path in Path(warehouse.root.path, PENDING).iterdir()
    ]
    assert warehouse.snapshot().obsolete_paths() == sorted(uncommitted_paths)
    dimension_paths = warehouse.snapshot().paths("Item")

    StarSchemaBuilder(
        SHOP_MODEL, sources(spark, items=[]), warehouse, TUESDAY
    ).run_resumably("june")
    completed_snapshot = warehouse.snapshot()
    assert_rows(completed_snapshot.read("Sale"), make_expected_sales(TUESDAY))
    assert completed_snapshot.paths("Item") == dimension_paths
    assert uncommitted_paths and set(uncommitted_paths) <= set(
        completed_snapshot.obsolete_paths()
    )
    all_files_df = spark.read.parquet(
        f"{warehouse.root.path}/Sale", recursiveFileLookup=True
    )
    assert_rows(all_files_df, make_expected_sales(TUESDAY))

    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, WEDNESDAY).run_resumably(
        "june"
    )
    assert warehouse.snapshot() is completed_snapshot
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, WEDNESDAY).run_resumably(
        "july"
    )
    assert_rows(warehouse.read("Sale"), make_expected_sales(WEDNESDAY))


def test_file_key_ranges_are_disjoint_when_foreign_key_join_shuffles(
    spark, warehouse, many_tasks
):
    sales = [(sale_id, 7 + sale_id % 2, "1") for sale_id in range(200)]
    StarSchemaBuilder(SHOP_MODEL, sources(spark, sales=sales), warehouse, MONDAY).run()
    sales_df = warehouse.read("Sale")
    assert_rows(
        sales_df, [(n + 1, MONDAY, n, item, 1, item - 5) for n, item, _ in sales]
    )
    key_ranges = sales_df.groupBy("_metadata.file_path").agg(
        F.min("SK_SALE_id"), F.max("SK_SALE_id")
    )
    key_ranges = sorted(row[1:] for row in key_ranges.collect())
    assert len(key_ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in pairwise(key_ranges)
    )


def test_reconciliation_is_computed_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_instrumented_source(name):
        df = sources(spark)(name)
        return df.mapInArrow(count_rows, df.schema) if name == "south" else df

    StarSchemaBuilder(
        SHOP_MODEL, read_instrumented_source, warehouse, MONDAY, strict=True
    ).run()
    assert rows_read.value == 1


def test_session_supports_mllib_after_build(spark, warehouse):
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run()
    training_df = spark.range(4).select(
        array_to_vector(F.array("id")).alias("features"),
        F.expr("double(id > 1) AS label"),
    )
    assert (
        len(
            LogisticRegression(maxIter=2)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def test_partial_build_keeps_foreign_keys_consistent(spark, warehouse):
    StarSchemaBuilder(
        SHOP_MODEL, sources(spark), warehouse, MONDAY, only=["Item"]
    ).run()
    assert "Sale" not in warehouse.snapshot()

    updated_sources = sources(spark, items=[(8, 1, 1)])
    StarSchemaBuilder(
        SHOP_MODEL, updated_sources, warehouse, TUESDAY, only=["Sale"]
    ).run()
    assert_rows(warehouse.read("Sale"), make_expected_sales(TUESDAY))

    StarSchemaBuilder(
        SHOP_MODEL, updated_sources, warehouse, WEDNESDAY, only=["Item"]
    ).run()
    assert_rows(
        warehouse.read("Sale").select("SK_ITEM_id"), [(1,), (0,), (None,), (0,)]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"tables": [SALE, ITEM, ITEM]},
        {"tables": [SALE]},
        {"tables": [replace(SALE, natural_key=["KIND_name"]), ITEM]},
        {"tables": [SALE, replace(ITEM, columns=["ITEM_id", "OTHER_name"])]},
        {"links": [Link("Item", "ITEM_id")]},
        {"links": [Link("Sale", "UNITS_number", "Item")]},
    ],
)
def test_inconsistent_model_raises(change):
    with pytest.raises(ModelError):
        replace(SHOP_MODEL, **change)


def test_model_subset_includes_referenced_tables():
    assert SHOP_MODEL.only("Sale").tables == [SALE, ITEM]
    assert SHOP_MODEL.only("Item").tables == [ITEM]
    assert Link("Sale", "ITEM_id") == Link("Sale", "ITEM_id", "Sale", "ITEM_id")
