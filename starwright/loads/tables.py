"""Single-table load jobs. Each job accepts the keyword arguments of `load_tables`."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.build import StarSchemaBuilder
from starwright.storage.warehouse import Snapshot, Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import WHOLESALE
from starwright.wholesale.schedule import LOAD_TIME


def load_tables(
    extracts: Extracts,
    *names: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
    strict: bool = False,
) -> Snapshot:
    """Overwrite the named tables (default: all) and any others needed for referential integrity."""
    warehouse = Warehouse(extracts.spark, target)
    StarSchemaBuilder(
        WHOLESALE, extracts.source, warehouse, load_time, strict, names
    ).run()
    return warehouse.snapshot()


def dim_product(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Product: every product version, denormalized with its product type and line."""
    return _load_table(spark, source_dir, "Product", options)


def dim_sales_staff(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Sales_Staff: staff with branch, country, territory and a manager foreign key."""
    return _load_table(spark, source_dir, "Sales_Staff", options)


def dim_retailer(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Retailer: companies with headquarters, type, segment, country and territory."""
    return _load_table(spark, source_dir, "Retailer", options)


def dim_retailer_contact(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Retailer_Contact: contacts with their reconciled site and a foreign key to Retailer."""
    return _load_table(spark, source_dir, "Retailer_Contact", options)


def dim_course(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Course, the lookup table of training courses."""
    return _load_table(spark, source_dir, "Course", options)


def dim_satisfaction_type(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Satisfaction_Type, the lookup table of possible survey answers."""
    return _load_table(spark, source_dir, "Satisfaction_Type", options)


def dim_return_reason(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Return_Reason, the lookup table of return reasons."""
    return _load_table(spark, source_dir, "Return_Reason", options)


def fact_orders(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Orders: order headers with their method and foreign keys to staff and contact."""
    return _load_table(spark, source_dir, "Orders", options)


def fact_order_details(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Order_Details: order lines with a foreign key to Product."""
    return _load_table(spark, source_dir, "Order_Details", options)


def fact_returns(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Returns: returned items, including those with no matching order line."""
    return _load_table(spark, source_dir, "Returns", options)


def fact_sales_target(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Sales_Target: revenue targets with foreign keys to Sales_Staff and Product."""
    return _load_table(spark, source_dir, "Sales_Target", options)


def fact_sales_forecast(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Sales_Forecast from the forecast feed, with a foreign key to Product."""
    return _load_table(spark, source_dir, "Sales_Forecast", options)


def fact_inventory_level(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Inventory_Level from the inventory feed."""
    return _load_table(spark, source_dir, "Inventory_Level", options)


def fact_training(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load Training: the courses that staff took. It has no natural key."""
    return _load_table(spark, source_dir, "Training", options)


def fact_satisfaction(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Satisfaction: the staff's yearly survey answers. It has no natural key."""
    return _load_table(spark, source_dir, "Satisfaction", options)


def _load_table(
    spark: SparkSession, source_dir: str, name: str, options: dict[str, Any]
) -> DataFrame:
    return load_tables(Extracts(spark, source_dir), name, **options).read(name)
