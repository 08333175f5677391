"""Source data profiling, used to size and tune a load before running it."""

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.suffixes import get_suffix
from starwright.operators.profile import (
    estimate_distinct,
    frequent_values,
    profile_columns,
)
from starwright.wholesale.extracts import (
    FACT_EXTRACTS,
    KEYED_EXTRACTS,
    Extracts,
    get_warehouse_names,
)

LINK_SOURCES = {
    "order_details": ("product_number",),
    "order_header": ("sales_staff_code", "retailer_contact_code"),
}


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source column: missing values, exact cardinality, top frequency and lengths."""
    extracts = Extracts(spark, source_dir)
    return extracts.report(KEYED_EXTRACTS, lambda name: profile_columns(extracts[name]))


def estimate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of each key column in the fact extracts."""
    extracts = Extracts(spark, source_dir)

    def estimate_cardinality(extract: str) -> DataFrame:
        keys = [
            c
            for c, name in get_warehouse_names(extract).items()
            if get_suffix(name) == "id"
        ]
        return estimate_distinct(extracts[extract].select(*keys))

    return extracts.report(FACT_EXTRACTS, estimate_cardinality)


def frequent_link_keys(
    spark: SparkSession, source_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find products, sellers and buyers that make up at least `share` of a foreign key column."""
    extracts = Extracts(spark, source_dir)

    def find_frequent_keys(extract: str) -> DataFrame:
        return frequent_values(extracts[extract].select(*LINK_SOURCES[extract]), share)

    return extracts.report(list(LINK_SOURCES), find_frequent_keys).toDF(
        "table_name", "column_name", "natural_key", "row_estimate", "filled_rows"
    )
