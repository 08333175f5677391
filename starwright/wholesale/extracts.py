"""Readers and validation for the wholesale Parquet extracts."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.columns import union_with_label
from starwright.operators.validation import Validation
from starwright.operators.vocabulary import ColumnMapping
from starwright.session import run_concurrently
from starwright.sources.feeds import parse_data_lines
from starwright.sources.parquet import read_table, stream_table
from starwright.wholesale.model import WHOLESALE
from starwright.wholesale.schemas import (
    DATABASE_TABLES,
    EXTRACTS,
    FEEDS,
    extract_schema,
)
from starwright.wholesale.vocabulary import VOCABULARY

FACT_EXTRACTS = ("order_details", "order_header", "returned_item", "sales_target_data")
VERSIONED_DIMENSIONS = ("product", "sales_staff", "retailer", "retailer_contact")
KEYED_EXTRACTS = (*FACT_EXTRACTS, *VERSIONED_DIMENSIONS, "retailer_site")


class Extracts:
    """Reader for a directory containing one `<name>.parquet` file or directory per extract."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.folder = str(source_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in EXTRACTS}

    def __getitem__(self, name: str) -> DataFrame:
        """Read a raw extract with its declared schema."""
        with self._locks[name]:
            if name not in self._tables:
                self._tables[name] = read_table(
                    self.spark, self.folder, name, extract_schema(name)
                )
            return self._tables[name]

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read an extract's files as a streaming DataFrame."""
        return stream_table(
            self.spark, self.folder, name, extract_schema(name), batch_bytes
        )

    def source(self, name: str) -> DataFrame:
        """Read a database table or feed using the table and column names the star model expects."""
        if name in FEEDS:
            return feed_fields(self["csv_line"], name)
        table = DATABASE_TABLES[name]
        df = self[table.extract]
        if table.part:
            discriminator_column, value = table.part
            df = df.filter(F.col(discriminator_column) == value)
        columns = table.extract_columns().items()
        return df.selectExpr(
            *(
                f"{extract_column} AS {table_column}"
                for table_column, extract_column in columns
            )
        )

    def validate(self, name: str) -> Validation:
        """Validate a keyed extract against the warehouse types of its columns."""
        return validate_extract(name, self[name])

    def report(
        self, names: Sequence[str], build_report: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Run `build_report` per extract and union the results with a leading `table_name` column."""
        reports = run_concurrently(self.spark, build_report, names)
        return union_with_label("table_name", dict(zip(names, reports)))


def natural_key(extract: str) -> str:
    """Return the natural key column of a keyed extract."""
    return extract_schema(extract).names[0]


def get_warehouse_names(
    extract: str, column_mapping: ColumnMapping = VOCABULARY
) -> dict[str, str]:
    """Map a keyed extract's columns to their warehouse names, omitting unmapped columns."""
    sources = [
        name for name, table in DATABASE_TABLES.items() if table.extract == extract
    ]
    columns = {column: column for column in extract_schema(extract).names}
    for table in WHOLESALE.tables:
        if table.source in sources:
            columns = {
                c: table.rename.get(c, c) for c in columns if c not in table.drop
            }
    return {
        c: column_mapping.names[alias]
        for c, alias in columns.items()
        if alias in column_mapping.names
    }


def validate_extract(extract: str, df: DataFrame) -> Validation:
    """Check that a keyed extract's rows have a key and that mapped columns match their types."""
    types = {
        column: VOCABULARY.types[name]
        for column, name in get_warehouse_names(extract).items()
    }
    return Validation(df, types, [natural_key(extract)])


def feed_fields(csv_lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's CSV lines into string columns."""
    return parse_data_lines(
        csv_lines_df.filter(F.col("feed") == feed).drop("feed"), FEEDS[feed]
    )
