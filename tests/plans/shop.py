"""A minimal star schema with synthetic source data for testing the loaders."""

from datetime import datetime

from starwright.operators.vocabulary import ColumnMapping
from starwright.plans.model import (
    Input,
    Link,
    Lookup,
    ReconciledSource,
    StarModel,
    Table,
)
from tests.support import frame

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 6, day) for day in (2, 3, 4))

VOCABULARY = ColumnMapping(
    {
        "item": "ITEM_id",
        "label": "KIND_name",
        "sale": "SALE_id",
        "units": "UNITS_number",
    }
)
SALE = Table(
    "Sale", "sales", ("SALE_id", "ITEM_id", "UNITS_number"), natural_key=["SALE_id"]
)
ITEM = Table(
    "Item",
    "items",
    ("ITEM_id", "KIND_name"),
    natural_key=["ITEM_id"],
    order_by=["version"],
    lookups=[Lookup("kinds", on="kind")],
    dimension=True,
)
KINDS = ReconciledSource(
    "kinds", "kind", {"north": Input("north"), "south": Input("south")}
)

# The fact table is intentionally declared before its dimension.
SHOP_MODEL = StarModel(
    VOCABULARY, [SALE, ITEM], [Link("Sale", "ITEM_id", "Item")], [KINDS]
)

SOURCE_SCHEMAS = {
    "sales": "sale int, item int, units string",
    "items": "item int, version int, kind int",
    "north": "kind int, label string",
    "south": "kind int, label string",
}
SOURCE_ROWS = {
    "sales": [(20, 7, "2.0"), (10, 8, None), (30, None, "1"), (40, 9, "1")],
    "items": [(7, 2, 2), (8, 1, 1), (7, 1, 1)],
    "north": [(1, "pen"), (2, None)],
    "south": [(2, "ink")],
}


def sources(spark, **overrides):
    """Return a reader for the default sources, with optional per-table row overrides."""
    rows_by_source = SOURCE_ROWS | overrides
    return lambda name: frame(spark, SOURCE_SCHEMAS[name], rows_by_source[name])
