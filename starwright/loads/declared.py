"""Load tables outside the wholesale model from any directory of Parquet tables."""

from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.columns import normalize_nulls
from starwright.operators.joins import lookup
from starwright.operators.ordering import add_row_numbers
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.model import StarModel
from starwright.sources.parquet import read_table
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.schedule import LOAD_TIME

ORDER_STAR_PATH = Path(__file__).with_name("order_star.json")


def order_retailer_star(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Build the star schema defined in `order_star.json` and return orders joined to retailers."""
    warehouse = Warehouse(spark, target)
    sources = partial(read_table, spark, source_dir)
    StarSchemaBuilder(
        StarModel.from_json(ORDER_STAR_PATH), sources, warehouse, load_time
    ).run()
    retailers = warehouse.read("Retailer").drop("Timestamp", "RETAILER_id")
    orders = warehouse.read("Orders").drop("Timestamp")
    return lookup(orders, retailers, "SK_RETAILER_id", keys_like=orders)


def keyed_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign dense surrogate keys to `lineitem`, sorted by all columns as it has no natural key."""
    line_items = normalize_nulls(read_table(spark, source_dir, "lineitem"))
    keyed_items = add_row_numbers(
        line_items, line_items.columns, "SK_Lineitem", Scratch(spark)
    )
    return keyed_items.select("SK_Lineitem", *line_items.columns)
