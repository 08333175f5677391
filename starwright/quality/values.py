"""Pre-load validation of source columns and values against the warehouse column mapping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import InvalidValueError
from starwright.functions.suffixes import SUFFIX_TYPES, get_suffix
from starwright.operators.columns import (
    require_columns,
    require_distinct_names,
    require_column_count,
    union_with_label,
)
from starwright.operators.profile import filled_count, per_column
from starwright.operators.validation import REASONS, Validation
from starwright.operators.vocabulary import ColumnMapping
from starwright.sources.parquet import read_table
from starwright.session import run_concurrently
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.extracts import (
    FACT_EXTRACTS,
    KEYED_EXTRACTS,
    Extracts,
    natural_key,
    get_warehouse_names,
)
from starwright.wholesale.schemas import extract_schema
from starwright.wholesale.vocabulary import WAREHOUSE_NAMES

# Columns that are strings in the source but numeric in the warehouse.
NUMERIC_TEXT_COLUMNS = {
    "product": ("production_cost", "margin"),
    "sales_staff": ("extension",),
    "retailer_contact": ("extension",),
}


def check_columns(
    spark: SparkSession, source_dir: str, *, names: Mapping[str, str] = WAREHOUSE_NAMES
) -> DataFrame:
    """Report each source column's warehouse name (null if unmapped) and non-missing value count.

    Raises if a warehouse name in `names` has a missing or unknown suffix, or if an extract lacks a
    declared column, has an extra column, or maps two columns to the same warehouse name.
    """
    mapping = ColumnMapping(names)

    def check_extract(extract: str) -> DataFrame:
        expected = extract_schema(extract).names
        mapped = get_warehouse_names(extract, mapping)
        source_df = require_columns(
            read_table(spark, source_dir, extract), expected, extract
        )
        require_column_count(source_df, len(expected), extract)
        require_distinct_names(list(mapped.values()))
        return per_column(
            source_df,
            warehouse_name=lambda f: (
                f"'{mapped[f.name]}'" if f.name in mapped else "string(NULL)"
            ),
            filled_cells=filled_count,
        ).selectExpr(
            "column_name",
            "ordinal",
            "warehouse_name",
            "substring_index(warehouse_name, '_', -1) AS suffix",
            "warehouse_name IS NOT NULL AS kept",
            "filled_cells",
        )

    return Extracts(spark, source_dir).report(KEYED_EXTRACTS, check_extract)


def check_values(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report the violation count and lowest violating key per source column and rule.

    With `strict`, raises `InvalidValueError` if any rule is violated.
    """
    extracts = Extracts(spark, source_dir)

    def get_violations(extract: str) -> DataFrame:
        rejected = extracts.validate(extract).rejected()
        return rejected.selectExpr(
            f"{natural_key(extract)} AS key", f"inline({REASONS})"
        )

    violations = (
        extracts.report(KEYED_EXTRACTS, get_violations)
        .groupBy("table_name", "column_name", "rule")
        .agg(F.count("*").alias("violations"), F.min("key").alias("first_key"))
    )
    if strict and (
        first := violations.orderBy("table_name", "column_name", "rule").first()
    ):
        raise InvalidValueError(
            f"{first.table_name}.{first.column_name} breaks the rule {first.rule} "
            f"in {first.violations} rows"
        )
    return violations


def quarantine_facts(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Split each fact extract into `accepted/<name>` and `quarantine/<name>`, keeping raw values.

    Returns the natural key and the failed columns of every quarantined row.
    """
    extracts = Extracts(spark, source_dir)

    def split_extract(extract: str) -> None:
        validation = extracts.validate(extract)
        txn.replace(f"accepted/{extract}", validation.accepted())
        txn.replace(f"quarantine/{extract}", validation.rejected())

    def read_failures(extract: str) -> DataFrame:
        return txn.read(f"quarantine/{extract}").selectExpr(
            f"{natural_key(extract)} AS natural_key",
            f"array_join({REASONS}.column_name, ',') AS failed_columns",
            f"array_size({REASONS}) AS failed_count",
        )

    with Warehouse(spark, target).transaction() as txn:
        run_concurrently(spark, split_extract, FACT_EXTRACTS)
    return extracts.report(FACT_EXTRACTS, read_failures)


def number_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the frequency and parsed value of each distinct string in the numeric text columns."""
    extracts = Extracts(spark, source_dir)

    def parse_column(extract: str, column: str) -> DataFrame:
        column_suffix = get_suffix(get_warehouse_names(extract)[column])
        value_counts = (
            extracts[extract].groupBy(column).count().toDF("raw_value", "occurrences")
        )
        validation = Validation(
            value_counts, {"raw_value": SUFFIX_TYPES[column_suffix]}
        )
        parsed_value = F.when(validation.fits(), validation.converted("raw_value"))
        typed_columns = {
            f"as_{suffix}": (parsed_value if suffix == column_suffix else F.lit(None))
            for suffix in ("money", "percentage", "number")
        }
        return validation.frame.withColumns(
            {"fits": validation.fits(), **typed_columns}
        )

    def parse_extract(extract: str) -> DataFrame:
        columns = NUMERIC_TEXT_COLUMNS[extract]
        return union_with_label(
            "column_name", {c: parse_column(extract, c) for c in columns}
        )

    return extracts.report(list(NUMERIC_TEXT_COLUMNS), parse_extract)
