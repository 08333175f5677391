"""Tests for the write amplification and storage footprint of a load."""

from dataclasses import replace

import pytest

from starwright.operators import ordering
from starwright.operators.sizing import estimate_input_bytes
from starwright.plans import keys
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.incremental import incremental_load
from starwright.plans.prepare import ReconciledSources
from starwright.sources.feeds import read_lines
from starwright.storage.scratch import Scratch
from tests.plans.shop import ITEM, MONDAY, SALE, SHOP_MODEL, TUESDAY, sources
from tests.support import assert_rows, configured

NUM_SALES = 100_000


@pytest.fixture
def staged(monkeypatch):
    """Record the columns and size in bytes of every DataFrame staged to scratch space."""
    original_stage, staged_writes = Scratch.stage, []

    def spy_stage(scratch, df, **options):
        staged_df = original_stage(scratch, df, **options)
        staged_writes.append((staged_df.columns, estimate_input_bytes(staged_df)))
        return staged_df

    monkeypatch.setattr(Scratch, "stage", spy_stage)
    return staged_writes


def make_large_sales_sources(spark):
    sales_df = spark.range(NUM_SALES).selectExpr(
        "int(id) sale", "int(7 + id % 2) item", "'1' units"
    )
    return lambda name: sales_df if name == "sales" else sources(spark)(name)


def read_link_states(warehouse):
    state_expr = r"regexp_extract(_metadata.file_path, r'/links=(\w+)/')"
    return warehouse.read("Sale").selectExpr("SK_SALE_id", "SK_ITEM_id", state_expr)


@pytest.mark.parametrize("column", ["SALE_id", "KIND_name"])
def test_joined_rows_are_staged_only_once(spark, warehouse, many_tasks, staged, column):
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run()
    assert sum(column in columns for columns, _ in staged) == 1


def test_dense_keys_compress_to_under_one_byte_per_row(spark, warehouse, staged):
    StarSchemaBuilder(
        SHOP_MODEL, make_large_sales_sources(spark), warehouse, MONDAY
    ).run()
    assert warehouse.read("Sale").count() == NUM_SALES
    assert estimate_input_bytes(warehouse.read("Sale")) < NUM_SALES
    assert sum(size for _, size in staged) < NUM_SALES


def test_large_table_is_partitioned_by_link_state_in_two_passes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keys, "RUN_BYTES", 0)
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run()
    resolved_rows = [(1, 3, "settled"), (2, 2, "settled"), (3, None, "settled")]
    assert_rows(read_link_states(warehouse), [*resolved_rows, (4, 0, "open")])
    assert (
        len({path.rpartition("/")[0] for path in warehouse.snapshot().paths("Sale")})
        == 2
    )

    StarSchemaBuilder(
        SHOP_MODEL, sources(spark, sales=[(40, 9, "1")]), warehouse, MONDAY
    ).run()
    assert_rows(read_link_states(warehouse), [(1, 0, "open")])


def test_line_numbers_add_negligible_size_to_staged_feed(
    spark, tmp_path, scratch, staged
):
    feed_path = tmp_path / "sales.csv"
    feed_path.write_text("ITEM,UNITS\n" + "7,1\n" * NUM_SALES)
    assert (
        read_lines(spark, str(feed_path), ["item", "units"], scratch).count()
        == NUM_SALES + 1
    )
    assert sum(size for _, size in staged) < NUM_SALES


def test_relink_resolves_foreign_keys_of_rows_appended_in_two_passes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keys, "RUN_BYTES", 0)
    with incremental_load(SHOP_MODEL, warehouse, MONDAY) as load:
        load.append(["Item", "Sale"], sources(spark), link=True)
    assert (
        len({path.rpartition("/")[0] for path in warehouse.snapshot().paths("Sale")})
        == 2
    )

    with incremental_load(SHOP_MODEL, warehouse, TUESDAY) as load:
        load.append("Item", sources(spark, items=[(9, 1, 1)]))
        load.relink()
    expected_links = enumerate([3, 2, None, 4], start=1)
    assert_rows(
        read_link_states(warehouse), [(*link, "settled") for link in expected_links]
    )


def test_foreign_keys_to_wide_dimension_with_few_keys_are_joined_after_sort(
    spark, warehouse, scratch, staged
):
    note_exprs = (f"md5(string(id * 20 + {n})) note_{n}" for n in range(20))
    wide_df = spark.range(500).selectExpr(
        "int(id + 8) item", "1 version", "1 kind", *note_exprs
    )
    items_df = scratch.stage(wide_df)
    item_table = replace(ITEM, order_by=items_df.columns[3:])

    def read_source(name):
        return items_df if name == "items" else sources(spark)(name)

    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": estimate_input_bytes(items_df) // 2},
    ):
        StarSchemaBuilder(
            replace(SHOP_MODEL, tables=[SALE, item_table]),
            read_source,
            warehouse,
            MONDAY,
        ).run()
    staged_sales_columns = [columns for columns, _ in staged if "SALE_id" in columns]
    assert ["SK_ITEM_id" in columns for columns in staged_sales_columns] == [False]
    resolved_rows = [(1, 1, "settled"), (3, None, "settled"), (4, 2, "settled")]
    assert_rows(read_link_states(warehouse), [*resolved_rows, (2, 0, "open")])


def test_staged_reconciliation_stores_keys_compactly(spark, scratch, staged):
    kinds_df = spark.range(NUM_SALES).selectExpr("int(id) kind", "'pen' label")
    reconciled_sources = ReconciledSources(
        SHOP_MODEL, [ITEM], lambda name: kinds_df, scratch
    )
    assert reconciled_sources("kinds").filter("label = 'pen'").count() == NUM_SALES
    assert sum(size for _, size in staged) < 3 * NUM_SALES


def test_trace_columns_are_staged_only_for_rejected_rows(spark, warehouse, staged):
    sales_df = spark.range(NUM_SALES).selectExpr(
        "int(id) sale",
        "7 item",
        "IF(id = 5, 'many', '1') units",
        "md5(string(id)) receipt",
    )
    model = replace(SHOP_MODEL, tables=[replace(SALE, trace=["receipt"]), ITEM])

    def read_source(name):
        return sales_df if name == "sales" else sources(spark)(name)

    StarSchemaBuilder(model, read_source, warehouse, MONDAY).run()
    assert warehouse.read("Sale").count() == NUM_SALES - 1
    rejected_df = warehouse.read("rejected/Sale").select("SALE_id", "receipt")
    assert_rows(rejected_df, [(5, sales_df.filter("sale = 5").first().receipt)])
    assert sum(size for _, size in staged) < NUM_SALES


def test_compact_staged_copy_uses_sort_partition_count_of_source(
    spark, scratch, monkeypatch
):
    source_df = scratch.stage(spark.range(NUM_SALES))
    monkeypatch.setattr(ordering, "RUN_BYTES", estimate_input_bytes(source_df) // 3)
    numbered_df = ordering.add_row_numbers(
        source_df, ["id"], "key", scratch, costly=True
    )
    assert (
        len(numbered_df.inputFiles())
        == ordering.estimate_sort_partitions(source_df)
        == 4
    )
    assert numbered_df.filter("key = id + 1").count() == NUM_SALES
