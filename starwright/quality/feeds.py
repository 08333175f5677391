"""Data quality report for the CSV feeds sent by the depots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.columns import prevent_filter_pushdown
from starwright.operators.validation import Validation
from starwright.sources.feeds import is_data_line, parse_fields
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.schemas import FEEDS, READING_FIELDS
from starwright.wholesale.vocabulary import VOCABULARY

# Both feeds have four fields, so their lines are parsed together and separated by feed afterwards.
_FIELD_COLUMNS = ("field_1", "field_2", "field_3", "field_4")


def feed_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each feed file's lines by status, so that problems can be reported to the sender.

    Each line is `skipped` (a header or empty), `malformed`, `unusable` (a field is missing or the
    month is invalid), `corrected` by a later line for the same product and month, or `in_force`.
    The lines are read and parsed only once.
    """
    lines_df = parse_fields(Extracts(spark, source_dir)["csv_line"], _FIELD_COLUMNS)
    classification = F.coalesce(
        *(_classify_line(lines_df, feed) for feed in FEEDS)
    ).alias("fate")
    counts_df = (
        prevent_filter_pushdown(lines_df.select("feed", "file_name", classification))
        .groupBy("feed", "file_name", "fate.state", "fate.subject")
        .agg(F.count("*").alias("lines"))
    )
    # For each product and month, the last file with a valid reading holds the single current line.
    window = Window.partitionBy(
        "feed", "subject", F.when(F.isnull("subject"), F.col("file_name"))
    )
    is_latest = F.isnotnull("subject") & F.max("file_name").over(window).eqNullSafe(
        F.col("file_name")
    )
    return (
        counts_df.withColumn("wins", is_latest)
        .groupBy("feed", "file_name")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(IF(state IS NULL, lines, 0)) AS skipped"),
            F.expr("sum(IF(state = 'malformed', lines, 0)) AS malformed"),
            F.expr("sum(IF(state = 'unusable', lines, 0)) AS unusable"),
            F.expr(
                "sum(IF(state = 'reading', lines, 0)) - count_if(wins) AS corrected"
            ),
            F.expr("count_if(wins) AS in_force"),
        )
    )


def _classify_line(lines_df: DataFrame, feed: str) -> Column:
    """Return a struct of `state` and `subject` for this feed's data lines, and null otherwise.

    `subject` holds the product, year and month, and is only set for valid readings.
    """
    field_columns = dict(zip(FEEDS[feed], _FIELD_COLUMNS, strict=True))
    types = {
        column: VOCABULARY.types[VOCABULARY.names[name]]
        for name, column in field_columns.items()
    }
    validation = Validation(lines_df, types)
    product, year, month, quantity = (
        validation.converted(field_columns[name])
        for name in ("product_number", *READING_FIELDS[feed])
    )
    is_usable = (
        product.isNotNull()
        & year.isNotNull()
        & quantity.isNotNull()
        & month.between(1, 12)
    )
    is_well_formed = validation.fits()
    state = (
        F.when(~is_well_formed, "malformed")
        .when(is_usable, "reading")
        .otherwise("unusable")
    )
    reading_key = F.when(is_well_formed & is_usable, F.array(product, year, month))
    classification = F.struct(state.alias("state"), reading_key.alias("subject"))
    return F.when((F.col("feed") == feed) & is_data_line(FEEDS[feed]), classification)
