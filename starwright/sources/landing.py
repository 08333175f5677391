"""Full-load ingestion of operational databases, with automatic table discovery."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.columns import union_all
from starwright.operators.profile import count_cells
from starwright.session import run_concurrently
from starwright.sources.sqlite import SqliteDatabase, with_raw_cells
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse


def ingest_databases(
    warehouse: Warehouse, paths: Mapping[str, str], mount: str | None = None
) -> DataFrame:
    """Load every table of the given SQLite databases into the warehouse as `<database>.<table>`.

    All tables are overwritten in a single transaction. Returns one row of statistics per stored
    table: `source_db`, `table_name`, `column_count`, `row_count` and `null_cells`. A numeric
    column with non-numeric values is stored as strings. For `mount`, see `SqliteDatabase`.
    """
    spark = warehouse.spark
    readers = run_concurrently(
        spark, partial(SqliteDatabase, spark, mount=mount), paths.values()
    )
    databases = dict(zip(paths, readers))
    tables = [
        (name, table)
        for name, database in databases.items()
        for table in database.tables()
    ]

    def ingest_table(source: tuple[str, str]) -> None:
        database, table = source
        staged_df = scratch.stage(databases[database].read_leniently(table))
        txn.replace(f"{database}.{table}", with_raw_cells({table: staged_df})[table])

    def profile_table(source: tuple[str, str]) -> DataFrame:
        database, table = source
        stored_df = txn.read(f"{database}.{table}")
        return stored_df.select(
            F.lit(database).alias("source_db"),
            F.lit(table).alias("table_name"),
            F.lit(len(stored_df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            count_cells(stored_df.columns, "IS NULL").alias("null_cells"),
        )

    with Scratch(spark) as scratch, warehouse.transaction() as txn:
        run_concurrently(spark, ingest_table, tables)
    return union_all(run_concurrently(spark, profile_table, tables))
