"""Tests for publishing, replacing and merging warehouse tables."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from starwright.errors import (
    ConcurrentWriteError,
    MissingSourceError,
    TypeMismatchError,
)
from starwright.operators.versions import latest
from starwright.storage.merge import MergeBatch, merge
from starwright.storage.scratch import Scratch, get_shared_folder
from starwright.storage.warehouse import Warehouse
from tests.support import assert_rows, frame


def make_numbers_df(spark, *values):
    return frame(spark, "n int", zip(values))


def list_data_files(warehouse):
    return set(Path(warehouse.root.path).rglob("*.parquet"))


def test_replacing_table_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.store("t", make_numbers_df(spark, 1))
    old_paths = warehouse.snapshot().paths("t")
    warehouse.store("t", original_df.selectExpr("n + 1 AS n"))

    assert_rows(original_df, [(1,)])
    assert_rows(Warehouse(spark, warehouse.root.path).read("t"), [(2,)])
    assert warehouse.snapshot().obsolete_paths() == old_paths


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.store("t", make_numbers_df(spark, 1))
    files_before = list_data_files(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.replace("t", make_numbers_df(spark, 2))
        txn.append("other", make_numbers_df(spark, 3))
        assert_rows(txn.read("t"), [(2,)])
        raise ZeroDivisionError

    assert_rows(warehouse.read("t"), [(1,)])
    assert "other" not in warehouse.snapshot()
    assert list_data_files(warehouse) == files_before


def test_create_and_drop_are_idempotent(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.drop("t")
        txn.create("t", make_numbers_df(spark).schema)
        assert txn.read("t").dtypes == [("n", "int")]
        txn.append("t", make_numbers_df(spark, 1))
        txn.create("t", spark.range(1).schema)
    assert_rows(warehouse.read("t"), [(1,)])

    paths = warehouse.snapshot().paths("t")
    Path(warehouse.root.path, "notes.txt").write_text("not the warehouse's own")
    with warehouse.transaction() as txn:
        txn.drop("t")
    with pytest.raises(MissingSourceError):
        warehouse.read("t")
    assert warehouse.snapshot().obsolete_paths() == paths


def test_append_rejects_mismatched_column_types(spark, warehouse):
    warehouse.store("t", make_numbers_df(spark, 1))
    with pytest.raises(TypeMismatchError), warehouse.transaction() as txn:
        txn.append("t", frame(spark, "n string", [("1",)]))


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("a", make_numbers_df(spark, 1))
        warehouse.store("b", make_numbers_df(spark, 2))
    assert set(warehouse.snapshot().tables) == {"a", "b"}

    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as txn:
        txn.append("a", make_numbers_df(spark, 3))
        warehouse.store("a", make_numbers_df(spark, 4))
    assert_rows(warehouse.read("a"), [(4,)])


def test_replace_partitions_overwrites_only_selected_partitions(spark, warehouse):
    def write_partitions(rows, years=None):
        with warehouse.transaction() as txn:
            txn.replace_partitions(
                "t", frame(spark, "n int, year int", rows), "year", years
            )
        return {path.rpartition("/")[2]: path for path in txn.paths("t")}

    paths_before = write_partitions([(1, 2022), (2, 2023), (3, 2024), (4, None)])
    paths_after = write_partitions(
        [(10, 2022), (20, 2023), (40, None)], [2023, 2024, None]
    )
    assert_rows(warehouse.read("t"), [(1,), (20,), (40,)])
    assert (
        len(paths_before) == 4 and paths_after["year=2022"] == paths_before["year=2022"]
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse, scratch):
    initial_df = spark.range(0, 400, 1, 4).selectExpr("id AS key", "1 AS version")
    files_before = set(warehouse.store("t", initial_df).inputFiles())
    for rows in ([(5, 2), (999, 2)], [(6, 0), (150, 3)]):
        with warehouse.transaction() as txn:
            batch = MergeBatch(
                frame(spark, "key bigint, version int", rows), "key", scratch
            )
            merge(txn, "t", batch, partial(latest, key="key", order_by="version"))

    merged_df = warehouse.read("t")
    assert merged_df.count() == 401
    assert_rows(merged_df.filter("version != 1"), [(5, 2), (150, 3), (999, 2)])
    assert len(files_before.intersection(merged_df.inputFiles())) == 2
    obsolete = warehouse.snapshot().obsolete_paths()
    assert obsolete and not any(
        path in file for path in obsolete for file in merged_df.inputFiles()
    )


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert all(
            str(shared_dir) in file
            for file in scratch.stage(spark.range(3)).inputFiles()
        )
    assert set(shared_dir.iterdir()) == entries_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
