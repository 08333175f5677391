"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails mid-write. Instead, Spark always
writes to a new directory, and a small JSON manifest lists the paths that make up each table:

    <warehouse>/_manifests/0000000007.json
    <warehouse>/_pending/<unique name>/part-*.parquet
    <warehouse>/<table>/<unique name>/part-*.parquet

A transaction stages its writes under `_pending`. On commit, it moves them into the table
directories and writes the next manifest, so a job that fails mid-write leaves no partial output
among a table's files. Committed files are never modified or deleted, so concurrent readers are
unaffected. A warehouse supports only one writing application at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.errors import (
    ConcurrentWriteError,
    MissingSourceError,
    TypeMismatchError,
)
from starwright.operators.columns import create_empty_df
from starwright.storage.location import StoragePath, ManagedFolder
from starwright.storage.scratch import COMPACT_PARQUET_OPTIONS, Scratch

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PENDING = "_pending"
_FILE = "_file"
_UUID_PATTERN = "[0-9a-f]{32}"


class Snapshot:
    """A point-in-time view of a warehouse's tables and key-value metadata (`notes`)."""

    def __init__(
        self, root: StoragePath, tables: dict[str, dict], notes: dict[str, Any]
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories and files, for use by tools other than Spark."""
        return [self._path(name, part) for part in self._parts(name)]

    def schema(self, name: str) -> StructType:
        """Return the schema of a table."""
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self._read(name, self._parts(name))

    def obsolete_paths(self) -> list[str]:
        """Return the paths of replaced, dropped or uncommitted data, for a retention job."""
        live_paths = {path for name in self.tables for path in self.paths(name)}
        live_ancestors = {
            path.rsplit("/", levels)[0] for path in live_paths for levels in (1, 2)
        }

        def find_unreferenced(folder: StoragePath, in_data_dir: bool) -> Iterator[str]:
            for name in folder.names():
                entry = folder / name
                is_data = in_data_dir or re.fullmatch(_UUID_PATTERN, name)
                if entry.path in live_paths:
                    continue
                if is_data and entry.path not in live_ancestors:
                    yield entry.path
                elif entry.is_folder():
                    yield from find_unreferenced(entry, bool(is_data))

        return sorted(
            [
                *find_unreferenced(self.root, False),
                *find_unreferenced(self.root / PENDING, False),
            ]
        )

    def _parts(self, name: str) -> list[str]:
        if name not in self:
            raise MissingSourceError(f"{self.root.path} has no table {name}")
        return self.tables[name]["parts"]

    def _path(self, name: str, part: str) -> str:
        return f"{self.root.path}/{name}/{part}"

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not parts:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(name, part) for part in parts)
        )


class Transaction(Snapshot):
    """Changes that are written eagerly, readable in the transaction, and committed atomically.

    Committing moves the staged files, so any DataFrame that must outlive the transaction has to
    be read after the commit.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.root, dict(base.tables), dict(base.notes))
        self.base = base
        self._pending: dict[str, ManagedFolder] = {}

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self._set(name, schema, [])

    def drop(self, name: str) -> None:
        """Drop a table from the manifest if it exists."""
        self.tables.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or overwrite a table with `rows`. See `append` for `partition_by`."""
        self._set(
            name, _stored_schema(rows, partition_by), self._write(rows, partition_by)
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows, creating the table if needed. Column names and types must match the table.

        The `partition_by` column splits the output into directories but is not itself stored.
        """
        incoming_schema = _stored_schema(rows, partition_by)
        self.create(name, incoming_schema)
        schema = self.schema(name)
        if {f.simpleString() for f in incoming_schema} != {
            f.simpleString() for f in schema
        }:
            raise TypeMismatchError(
                f"{name} holds {schema.simpleString()}, not {incoming_schema.simpleString()}"
            )
        self._set(
            name,
            schema,
            [*self.tables[name]["parts"], *self._write(rows, partition_by)],
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        values: Collection[int | None] | None = None,
    ) -> None:
        """Overwrite a table partitioned by the integer `column`, which is not itself stored.

        If `values` is given, only those partitions are overwritten, and any of them with no
        incoming rows is removed. All other partitions are retained.
        """
        retained_parts: list[str] = []
        if values is not None:
            predicates = (
                f"{column} <=> {'NULL' if value is None else value}" for value in values
            )
            rows = rows.filter(" OR ".join(predicates) or "false")
            partition_dirs = {
                f"{column}={NULL_PARTITION if value is None else value}"
                for value in values
            }
            parts = self.tables[name]["parts"] if name in self else []
            retained_parts = [
                part for part in parts if part.rpartition("/")[2] not in partition_dirs
            ]
        self._set(
            name,
            _stored_schema(rows, column),
            retained_parts + self._write(rows, column),
        )

    def take_files(
        self,
        name: str,
        row_filter: Callable[[DataFrame], DataFrame],
        skip_partition: str | None = None,
    ) -> DataFrame | None:
        """Remove every file containing a row matched by `row_filter` from a table's manifest entry.

        Returns all rows of those files, or None if no file matches. The caller updates the rows
        and appends them again (copy-on-write), so only the affected files are rewritten.
        `row_filter` must filter or semi-join the table and preserve its columns. The partition
        `skip_partition`, given as `<column>=<value>`, is pruned from the scan.
        """
        parts = self.tables[name]["parts"] if name in self else []
        candidate_parts = [
            part for part in parts if skip_partition not in part.split("/")
        ]
        if not candidate_parts:
            return None
        relative_path = F.regexp_extract(
            "_metadata.file_path", f".*/({_UUID_PATTERN}/.*)", 1
        )
        matched_df = row_filter(
            self._read(name, candidate_parts).withColumn(_FILE, relative_path)
        )
        matched_files = {
            row[_FILE] for row in matched_df.select(_FILE).distinct().collect()
        }
        if not matched_files:
            return None
        affected_dirs = {
            file.rpartition("/")[0] for file in matched_files
        }.intersection(parts)
        expanded_files = [
            f"{part}/{file}"
            for part in affected_dirs
            for file in StoragePath(self.spark, self._path(name, part)).names()
        ]
        removed_df = self._read(name, sorted(matched_files))
        self._set(
            name,
            removed_df.schema,
            sorted({*parts, *expanded_files} - affected_dirs - matched_files),
        )
        return removed_df

    def discard(self) -> None:
        """Delete this transaction's staged directories that have not been moved to a table."""
        for folder in self._pending.values():
            folder.remove()

    def move_to_tables(self) -> None:
        """Move staged directories into the tables that reference them and delete the rest."""
        for name, table in self.tables.items():
            for staged_dir in self._pending.keys() & {
                part.partition("/")[0] for part in table["parts"]
            }:
                self._pending.pop(staged_dir).rename_to(self.root / name / staged_dir)
        self.discard()

    def _path(self, name: str, part: str) -> str:
        return super()._path(
            PENDING if part.partition("/")[0] in self._pending else name, part
        )

    def _set(self, name: str, schema: StructType, parts: list[str]) -> None:
        self.tables[name] = {"schema": schema.toNullable().jsonValue(), "parts": parts}

    def _write(self, rows: DataFrame, partition_by: str | None) -> list[str]:
        """Write `rows` to a new staging directory and return the relative paths to add to a table."""
        folder = ManagedFolder(self.spark, f"{self.root.path}/{PENDING}")
        self._pending[folder.name] = folder
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            folder.path, partitionBy=partition_by
        )
        return (
            [f"{folder.name}/{partition}" for partition in folder.names()]
            if partition_by
            else [folder.name]
        )


class Warehouse:
    """Named Parquet tables under `path`, which defaults to a session-scoped temporary directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path or Scratch(spark).new_path())
        self._manifests = self.root / "_manifests"
        self._lock = threading.RLock()
        self._latest = Snapshot(self.root, {}, {})
        committed_versions = [
            int(name.removesuffix(".json")) for name in self._manifests.names()
        ]
        self._next_version = max(committed_versions, default=1)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        with self._lock:
            while (manifest := self._manifests / self._next_name()).exists():
                self._latest = Snapshot(self.root, **json.loads(manifest.read_text()))
                self._next_version += 1
            return self._latest

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the result."""
        return self.snapshot().read(name)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and read it back."""
        with self.transaction() as txn:
            txn.replace(name, rows)
        return txn.read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically, or roll them back if it raises."""
        txn = Transaction(self.snapshot())
        try:
            yield txn
            self._publish(txn)
        except Exception:
            txn.discard()
            raise

    def _publish(self, txn: Transaction) -> None:
        with self._lock:
            latest = self.snapshot()
            tables = _rebase(txn.base.tables, txn.tables, latest.tables)
            notes = _rebase(txn.base.notes, txn.notes, latest.notes)
            txn.move_to_tables()
            if (tables, notes) != (latest.tables, latest.notes):
                manifest = json.dumps({"tables": tables, "notes": notes})
                self._manifests.create_text(self._next_name(), manifest)

    def _next_name(self) -> str:
        return f"{self._next_version:010d}.json"


def _stored_schema(rows: DataFrame, partition_by: str | None) -> StructType:
    return StructType([field for field in rows.schema if field.name != partition_by])


def _rebase(base: dict, updated: dict, latest: dict) -> dict:
    """Apply the diff between `base` and `updated` to `latest`, raising on a write conflict."""
    changed_keys = {
        name
        for name in base.keys() | updated.keys()
        if base.get(name) != updated.get(name)
    }
    for name in sorted(changed_keys):
        if latest.get(name) != base.get(name):
            raise ConcurrentWriteError(f"{name} was changed by another transaction")
    unchanged = {
        name: entry for name, entry in latest.items() if name not in changed_keys
    }
    return unchanged | {
        name: entry for name, entry in updated.items() if name in changed_keys
    }
