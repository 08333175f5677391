"""Tests for incremental loads: key sequences, late-arriving data, versioning, inferred members."""

import pytest
from pyspark.sql import functions as F

from starwright.errors import InvalidValueError
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.incremental import incremental_load
from starwright.storage.warehouse import Transaction
from tests.plans.shop import MONDAY, SHOP_MODEL, TUESDAY, WEDNESDAY, sources
from tests.support import assert_rows, count_row_frequencies


@pytest.fixture
def loaded(spark, warehouse):
    with incremental_load(SHOP_MODEL, warehouse, MONDAY) as load:
        load.append("Sale", sources(spark))
        load.append("Item", sources(spark))
        load.relink()
    return warehouse


def links(warehouse):
    return warehouse.read("Sale").select("SK_SALE_id", "SALE_id", "SK_ITEM_id")


def test_relink_resolves_late_arriving_rows_and_preserves_resolved_keys(spark, loaded):
    late_sources = sources(spark, items=[(9, 1, 1), (7, 3, 1)], sales=[(5, 7, "1")])
    with incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.create("Sale")
        load.append("Item", late_sources)
        load.append("Sale", late_sources)
        load.relink()
    assert_rows(
        links(loaded), [(1, 10, 3), (2, 20, 2), (3, 30, None), (4, 40, 5), (5, 5, 4)]
    )

    resolved_snapshot = loaded.snapshot()
    with incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.relink()
    assert loaded.snapshot() is resolved_snapshot


def test_relink_does_not_rewrite_resolved_rows(spark, warehouse):
    StarSchemaBuilder(SHOP_MODEL, sources(spark), warehouse, MONDAY).run()
    before = count_row_frequencies(
        warehouse.read("Sale").select("SALE_id", "_metadata.file_path")
    )
    with incremental_load(SHOP_MODEL, warehouse, TUESDAY) as load:
        load.append("Item", sources(spark, items=[(9, 1, 1)]))
        load.relink()
    after = count_row_frequencies(
        warehouse.read("Sale").select("SALE_id", "_metadata.file_path")
    )
    assert [sale_id for sale_id, _ in after - before] == [40]


def test_failure_during_relink_loses_no_rows(spark, loaded, monkeypatch):
    def raise_os_error(*_):
        raise OSError

    before = count_row_frequencies(loaded.read("Sale"))
    with pytest.raises(OSError), incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.append("Item", sources(spark, items=[(9, 1, 1)]))
        monkeypatch.setattr(Transaction, "append", raise_os_error)
        load.relink()
    assert count_row_frequencies(loaded.read("Sale")) == before


def test_inferred_members_resolve_all_unmatched_foreign_keys(loaded):
    with incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.infer_members("Item")
        load.relink()
    assert_rows(loaded.read("Item").filter("SK_ITEM_id > 3"), [(4, TUESDAY, 9, None)])
    assert_rows(links(loaded), [(1, 10, 3), (2, 20, 2), (3, 30, None), (4, 40, 4)])


def test_inferred_member_is_completed_by_one_copy_of_earliest_row(spark, loaded):
    with incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.infer_members("Item")
    with incremental_load(SHOP_MODEL, loaded, WEDNESDAY) as load:
        load.complete_members(
            "Item", sources(spark, items=[(9, 2, 1), (9, 1, 2), (9, 1, 2)])
        )
    expected = [
        (4, TUESDAY, 9, "ink"),
        (5, WEDNESDAY, 9, "ink"),
        (6, WEDNESDAY, 9, "pen"),
    ]
    assert_rows(loaded.read("Item").filter("SK_ITEM_id > 3"), expected)
    assert_rows(loaded.read("inferred/Item"), [(4, TUESDAY, 9, True)])

    StarSchemaBuilder(SHOP_MODEL, sources(spark), loaded, WEDNESDAY).run()
    assert "inferred/Item" not in loaded.snapshot()


def test_rejected_table_tolerates_source_type_changes_between_loads(spark, warehouse):
    sales_df = sources(spark, sales=[(1, 7, "2.5")])("sales")
    for load_time, data_type in (
        (MONDAY, "double"),
        (TUESDAY, "string"),
        (WEDNESDAY, "double"),
    ):
        with incremental_load(SHOP_MODEL, warehouse, load_time) as load:
            load.append(
                "Sale",
                lambda _: sales_df.withColumn("units", F.col("units").cast(data_type)),
            )
    assert_rows(warehouse.read("rejected/Sale").select("UNITS_number"), [("2.5",)] * 3)


def test_replay_loads_repaired_rows_once_and_leaves_other_rejected_rows_unchanged(
    spark, loaded
):
    with incremental_load(SHOP_MODEL, loaded, MONDAY) as load:
        load.append("Sale", sources(spark, sales=[(1, 7, "2 pcs"), (2, 7, "many pcs")]))
    for load_time in (TUESDAY, WEDNESDAY):
        with incremental_load(SHOP_MODEL, loaded, load_time) as load:
            repaired_units = F.substring_index("UNITS_number", " ", 1)
            load.replay_rejected("Sale", lambda _: {"UNITS_number": repaired_units})
    assert_rows(
        loaded.read("Sale").filter("SK_SALE_id > 4"), [(5, TUESDAY, 1, 7, 2, 2)]
    )
    assert_rows(
        loaded.read("rejected/Sale").drop("reasons"), [(MONDAY, 2, 7, "many pcs")]
    )


def test_reloading_dimension_updates_referencing_foreign_keys(spark, loaded):
    with incremental_load(SHOP_MODEL, loaded, TUESDAY) as load:
        load.drop(["Item", "Unknown"])
        assert load.load_absent(sources(spark, items=[(9, 1, 1), (8, 1, 1)])) == [
            "Item"
        ]
        assert load.load_absent(sources(spark)) == []
    assert_rows(links(loaded), [(1, 10, 1), (2, 20, 0), (3, 30, None), (4, 40, 2)])


def test_only_new_and_changed_rows_create_versions(spark, warehouse):
    item_updates = [(7, 3, 2), (8, 2, 1), (8, 3, 2), (9, 1, 1), (None, 1, 1)]
    for load_time, overrides in [
        (MONDAY, {}),
        (TUESDAY, {"items": item_updates}),
        (TUESDAY, {"items": item_updates}),
    ]:
        with incremental_load(SHOP_MODEL, warehouse, load_time) as load:
            load.append_changes("Item", sources(spark, **overrides))
    initial_rows = [(1, MONDAY, 7, "ink"), (2, MONDAY, 8, "pen")]
    assert_rows(
        warehouse.read("Item"),
        [*initial_rows, (3, TUESDAY, 8, "ink"), (4, TUESDAY, 9, "pen")],
    )
    assert warehouse.read("rejected/Item").count() == 1


def test_failed_strict_load_commits_nothing(spark, warehouse):
    with pytest.raises(InvalidValueError):
        with incremental_load(SHOP_MODEL, warehouse, MONDAY, strict=True) as load:
            load.append("Item", sources(spark))
            load.append("Sale", sources(spark, sales=[(1, 7, "many")]))
    assert not warehouse.snapshot().tables
