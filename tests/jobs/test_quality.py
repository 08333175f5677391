"""Test the data quality audits against their reference SQL."""

import pytest

from starwright.errors import (
    ConflictError,
    DuplicateColumnError,
    InvalidValueError,
    MissingSuffixError,
    UnknownSuffixError,
    ColumnCountError,
)
from starwright.quality import (
    completeness,
    feeds,
    keys,
    overlap,
    profiles,
    returns,
    sql,
    values,
)
from starwright.wholesale.vocabulary import WAREHOUSE_NAMES
from tests.support import assert_tables_equal, run_sql

REFERENCE_SQL = {
    values.check_columns: sql.COLUMN_CHECK_SQL,
    values.check_values: sql.VALUE_VIOLATIONS_SQL,
    values.quarantine_facts: sql.QUARANTINED_FACTS_SQL,
    values.number_spellings: sql.NUMBER_SPELLINGS_SQL,
    profiles.column_profile: sql.COLUMN_PROFILE_SQL,
    profiles.frequent_link_keys: sql.FREQUENT_LINK_KEYS_SQL,
    keys.repeated_key_report: sql.REPEATED_KEYS_SQL,
    keys.reference_integrity: sql.REFERENCE_INTEGRITY_SQL,
    keys.underivable_order_columns: sql.UNDERIVABLE_ORDER_COLUMNS_SQL,
    overlap.site_agreement: sql.SITE_AGREEMENT_SQL,
    overlap.conflicting_cells: sql.CONFLICTING_CELLS_SQL,
    overlap.unkeyed_site_matches: sql.SITE_MATCHES_SQL,
    overlap.duplicate_contact_groups: sql.CONTACT_GROUPS_SQL,
    completeness.join_loss_audit: sql.JOIN_LOSSES_SQL,
    completeness.unresolved_links: sql.UNRESOLVED_LINKS_SQL,
    completeness.order_line_control_totals: sql.CONTROL_TOTALS_SQL,
    returns.return_anomalies: sql.RETURN_ANOMALIES_SQL,
    completeness.star_row_balance: sql.ROW_BALANCE_SQL,
    feeds.feed_file_report: sql.FEED_FILES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(rough_results, rough_dir, job):
    assert_tables_equal(
        rough_results[job].result(), run_sql(REFERENCE_SQL[job], rough_dir)
    )


def test_key_count_estimates_are_within_five_percent(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = profiles.estimate_key_counts(spark, input_dir).collect()
    estimates = {tuple(row[:3]): row.distinct_estimate for row in rows}
    exact_rows = run_sql(sql.EXACT_KEY_COUNTS_SQL, input_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for *column_key, distinct_count in (row.values() for row in exact_rows):
        assert estimates[tuple(column_key)] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_strict_audits_raise_on_first_violation(spark, rough_dir):
    with pytest.raises(
        InvalidValueError, match="order_details.quantity .* out_of_range"
    ):
        values.check_values(spark, rough_dir, strict=True)
    with pytest.raises(ConflictError, match="retailer_code"):
        overlap.site_agreement(spark, rough_dir, strict=True)


@pytest.mark.parametrize(
    "city, error",
    [
        ("CITY", MissingSuffixError),
        ("CITY_town", UnknownSuffixError),
        ("REGION_name", DuplicateColumnError),
    ],
)
def test_rejects_invalid_column_name_mapping(spark, rough_dir, city, error):
    with pytest.raises(error):
        values.check_columns(spark, rough_dir, names=WAREHOUSE_NAMES | {"city": city})


def test_rejects_extract_with_extra_column(spark, rough_dir, tmp_path):
    df = spark.read.parquet(f"{rough_dir}/order_details.parquet").selectExpr(
        "*", "1 AS extra"
    )
    df.write.parquet(str(tmp_path / "order_details.parquet"))
    with pytest.raises(ColumnCountError):
        values.check_columns(spark, str(tmp_path))
