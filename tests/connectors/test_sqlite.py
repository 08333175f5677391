"""Tests for reading and writing SQLite files."""

import shutil
import sqlite3
from contextlib import closing

import pytest
from starwright.sources.landing import ingest_databases
from tests.support import assert_rows, frame

TWO_ROW_TABLE_SQL = "CREATE TABLE t (n INT); INSERT INTO t VALUES (1), (2);"


def make_database(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_ingest_discovers_all_tables_and_overwrites_on_rerun(tmp_path, warehouse):
    site_ddl = "CREATE TABLE site (id INTEGER PRIMARY KEY AUTOINCREMENT, [post.code] VARCHAR(9));"
    paths = {
        "sales": make_database(
            tmp_path / "s.db", f"{site_ddl} INSERT INTO site VALUES (1, NULL);"
        ),
        "crm": make_database(tmp_path / "c.db", site_ddl),
    }
    expected = [("sales", "site", 2, 1, 1), ("crm", "site", 2, 0, 0)]
    assert_rows(ingest_databases(warehouse, paths), expected)
    assert_rows(ingest_databases(warehouse, paths), expected)
    assert warehouse.read("crm.site").dtypes == [
        ("id", "bigint"),
        ("post.code", "string"),
    ]


def test_ingest_stores_mixed_type_column_as_string(tmp_path, warehouse):
    path = make_database(
        tmp_path / "x.db", f"{TWO_ROW_TABLE_SQL} INSERT INTO t VALUES ('x21');"
    )
    ingest_databases(warehouse, {"crm": path})
    assert_rows(warehouse.read("crm.t"), [("1",), ("2",), ("x21",)])
