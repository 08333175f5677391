"""Completeness audits: rows dropped by joins, unresolved foreign keys and control totals."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import total
from starwright.loads.tables import load_tables
from starwright.operators.columns import union_all
from starwright.operators.joins import lookup
from starwright.plans.inspection import awaited_keys, join_losses, row_balance
from starwright.plans.model import Link
from starwright.plans.prepare import ReconciledSources, rejected_table_name
from starwright.session import run_concurrently
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.model import WHOLESALE


def join_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows dropped by each inner join in the load. These rows are not quarantined."""
    tables = [table for table in WHOLESALE.tables if table.lookups]
    sources = ReconciledSources(WHOLESALE, tables, Extracts(spark, source_dir).source)
    loss_df = union_all(
        run_concurrently(spark, lambda table: join_losses(table, sources), tables)
    )
    return loss_df.withColumn("lookup_name", F.substring_index("lookup_name", ".", -1))


def star_row_balance(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load the star schema and count each table's source rows as stored, rejected or dropped.

    Keyword arguments are passed to `load_tables`.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = load_tables(extracts, **options)
    sources = ReconciledSources(WHOLESALE, WHOLESALE.tables, extracts.source)
    compute_balance = partial(row_balance, sources=sources, stored=warehouse)
    return union_all(run_concurrently(spark, compute_balance, WHOLESALE.tables))


def unresolved_links(spark: SparkSession, source_dir: str, **options: Any) -> DataFrame:
    """Load the tables that have foreign keys and list the natural keys that did not resolve.

    The `cause` is 'absent' if the key is missing from the source, and 'dropped' if a join or a
    validation check removed it during the load. Keyword arguments are passed to `load_tables`.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = load_tables(
        extracts, *(link.table for link in WHOLESALE.links), **options
    )

    def classify_unresolved_keys(link: Link) -> DataFrame:
        source_df = extracts.source(WHOLESALE.table(link.foreign_table).source)
        keys_df = source_df.selectExpr(
            f"{source_df.columns[0]} AS natural_key", "'dropped' AS cause"
        )
        return lookup(awaited_keys(link, warehouse), keys_df.distinct(), "natural_key")

    return union_all(map(classify_unresolved_keys, WHOLESALE.links)).fillna(
        "absent", "cause"
    )


def order_line_control_totals(
    spark: SparkSession, source_dir: str, **options: Any
) -> DataFrame:
    """Load Order_Details and check per extract month that every line is stored or quarantined.

    Both counts are read back from the warehouse. The stored table has no extract timestamp, so
    each line's month is taken from the source by order detail code. Keyword arguments are passed
    to `load_tables`.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = load_tables(extracts, "Order_Details", **options)
    revenue_expr = "QUANTITY_number * UNIT_SALE_PRICE_money"
    source_df = extracts["order_details"].selectExpr(
        "order_detail_code AS ORDER_DETAIL_id",
        "trunc(date(extracted_at), 'month') AS extract_month",
        "1 AS source_rows",
    )
    stored_df = warehouse.read("Order_Details").selectExpr(
        "ORDER_DETAIL_id",
        "1 AS stored_rows",
        "QUANTITY_number AS total_quantity",
        f"{revenue_expr} AS revenue",
        f"IF(SK_PRODUCT_id > 0, NULL, {revenue_expr}) AS unlinked_revenue",
    )
    rejected_df = warehouse.read(rejected_table_name("Order_Details")).selectExpr(
        "ORDER_DETAIL_id", "1 AS rejected_rows"
    )
    count_columns = ("source_rows", "stored_rows", "rejected_rows")
    amount_columns = ("total_quantity", "revenue", "unlinked_revenue")
    return (
        union_all([source_df, stored_df, rejected_df], pad=True)
        .groupBy("ORDER_DETAIL_id")
        .agg(
            F.max("extract_month").alias("extract_month"),
            *(F.sum(name).alias(name) for name in count_columns + amount_columns),
        )
        .groupBy("extract_month")
        .agg(*(total(name).alias(name) for name in count_columns + amount_columns))
        .selectExpr(
            "extract_month",
            *count_columns,
            "source_rows = stored_rows + rejected_rows AS balanced",
            *amount_columns,
        )
    )
