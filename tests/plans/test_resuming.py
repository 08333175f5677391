"""Tests for resumable builds: work lost in a crash and validation before the first write."""

from dataclasses import replace
from pathlib import Path

import pytest

from starwright.errors import InvalidValueError
from starwright.plans import build, keys
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.model import Link
from starwright.storage.warehouse import Transaction
from tests.plans.shop import ITEM, MONDAY, SALE, SHOP_MODEL, TUESDAY, sources
from tests.support import assert_rows, frame

REFUND = replace(SALE, name="Refund", natural_key=(), order_by=["SALE_id"])
TWO_FACT_MODEL = replace(SHOP_MODEL, tables=[REFUND, SALE, ITEM])


@pytest.fixture(autouse=True)
def one_fact_per_batch(monkeypatch):
    monkeypatch.setattr(build, "TASK_BYTES", 1, raising=False)


def test_resume_recomputes_only_the_interrupted_fact_table(
    spark, warehouse, monkeypatch
):
    original_assign_keys = keys.assign_keys
    original_replace = Transaction.replace
    keyed_tables = []

    def spy_assign_keys(model, table, *args, **kwargs):
        keyed_tables.append(table.name)
        return original_assign_keys(model, table, *args, **kwargs)

    def crash_after_fact_write(transaction, name, *args):
        original_replace(transaction, name, *args)
        if name in ("Refund", "Sale"):
            raise SystemExit

    monkeypatch.setattr(keys, "assign_keys", spy_assign_keys)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Transaction, "replace", crash_after_fact_write)
        StarSchemaBuilder(
            TWO_FACT_MODEL, sources(spark), warehouse, MONDAY
        ).run_resumably("june")
    StarSchemaBuilder(TWO_FACT_MODEL, sources(spark), warehouse, TUESDAY).run_resumably(
        "june"
    )
    assert sorted(keyed_tables) == ["Item", "Refund", "Refund", "Sale"]
    assert_rows(
        warehouse.read("Sale").select("SK_ITEM_id"), [(3,), (2,), (None,), (0,)]
    )


def test_resolves_foreign_keys_between_fact_tables(spark, warehouse):
    model = replace(
        TWO_FACT_MODEL, links=[*SHOP_MODEL.links, Link("Refund", "SALE_id", "Sale")]
    )
    StarSchemaBuilder(model, sources(spark), warehouse, MONDAY).run_resumably("june")
    foreign_keys_df = warehouse.read("Refund").select("SALE_id", "SK_SALE_id")
    assert_rows(foreign_keys_df, [(10, 1), (20, 2), (30, 3), (40, 4)])


def test_strict_build_validates_facts_before_writing_dimensions(spark, warehouse):
    dirty_sources = sources(spark, sales=[(20, 7, "2.5")])
    with pytest.raises(InvalidValueError):
        StarSchemaBuilder(
            SHOP_MODEL, dirty_sources, warehouse, MONDAY, strict=True
        ).run_resumably("june")
    assert not Path(warehouse.root.path).exists()
