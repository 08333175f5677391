"""Test building the star schema from SQLite databases and CSV files, and through the CLI."""

import shutil
import sqlite3
from contextlib import closing
from itertools import groupby

import pytest

from starwright.cli import main
from starwright.loads import sql
from starwright.loads.declared import ORDER_STAR_PATH
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.schemas import DATABASE_TABLES, FEEDS
from tests.support import assert_matches_sql

DATABASE_FILENAMES = {
    database: f"{database}.sqlite" for database in ("sales", "staff", "crm")
}
DATABASE_FILENAMES["sales.sales_target_data"] = "Targets"


@pytest.fixture(scope="module")
def source_files(spark, rough_dir, tmp_path_factory):
    """Write one SQLite file per database, plus the CSV feeds, with uppercase column names.

    The files are created without using the library's own writer.
    """
    source_dir = tmp_path_factory.mktemp("files")
    extracts = Extracts(spark, rough_dir)
    for name in DATABASE_TABLES:
        database, _, table = name.partition(".")
        table, rows = DATABASE_FILENAMES.get(name, table), extracts.source(name)
        select_exprs = (
            f"string({c})" if c == "extracted_at" else c for c in rows.columns
        )
        export_df = rows.selectExpr(*select_exprs)
        with closing(
            sqlite3.connect(source_dir / DATABASE_FILENAMES[database])
        ) as connection, connection:
            connection.execute(
                f"CREATE TABLE {table} ({', '.join(rows.columns).upper()})"
            )
            placeholders = ", ".join("?" * len(rows.columns))
            connection.executemany(
                f"INSERT INTO {table} VALUES ({placeholders})", export_df.collect()
            )

    lines = (
        extracts["csv_line"]
        .select("feed", "file_name", "line_no", "line_text")
        .collect()
    )
    for (feed, file_name), rows in groupby(sorted(lines), key=lambda row: row[:2]):
        texts = [row.line_text for row in rows if "\n" not in row.line_text]
        (source_dir / feed).mkdir(exist_ok=True)
        (source_dir / feed / file_name).write_text(
            "\n".join([",".join(FEEDS[feed]).upper(), *texts])
        )
    return str(source_dir)


def test_cli_builds_model_from_json(rough_dir, warehouse):
    assert (
        main(["build", rough_dir, warehouse.root.path, "--model", str(ORDER_STAR_PATH)])
        == 0
    )
    assert warehouse.read("Orders").columns[-1] == "SK_RETAILER_id"

    row_count = warehouse.read("Orders").count()
    args = [f"--model={ORDER_STAR_PATH}", rough_dir]
    assert main(["append", *args, warehouse.root.path]) == 0
    assert warehouse.read("Orders").count() == 2 * row_count
    assert main(["reload", *args, warehouse.root.path, "Orders"]) == 0
    assert warehouse.read("Orders").count() == row_count


def test_cli_lists_and_runs_jobs(spark, rough_dir, tmp_path, capsys):
    main(["jobs"])
    assert "loads.current_contacts" in capsys.readouterr().out
    output_path = str(tmp_path / "contacts")
    assert (
        main(["run", "loads.current_contacts", rough_dir, "--output", output_path]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), sql.CURRENT_CONTACTS_SQL, rough_dir
    )
