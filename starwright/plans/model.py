"""Star schema definition: column mapping, tables, foreign keys and reconciled sources."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starwright.errors import ModelError
from starwright.functions.text import quoted
from starwright.operators.links import link_column_name
from starwright.operators.vocabulary import ColumnMapping

LOAD_TIME_COLUMN = "Timestamp"

# Resolves a source table name to its DataFrame.
Sources = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Input:
    """A source table, with `rename` applied before any other transformation."""

    source: str
    rename: Mapping[str, str] = field(default_factory=dict, kw_only=True)


@dataclass(frozen=True)
class Lookup(Input):
    """A lookup table that is inner-joined to the preceding join result on the `on` column."""

    on: str


@dataclass(frozen=True)
class ReconciledSource:
    """A source that merges two systems' copies of a table. `sides` is keyed by system name."""

    name: str
    key: str
    sides: Mapping[str, Input]


@dataclass(frozen=True)
class Table:
    """Defines how a warehouse table is built from a source.

    Attributes:
        columns: The output columns under their warehouse names, in order. The load fails if it
            produces different columns.
        natural_key: Output columns that must not be null. They need not be unique: a duplicate
            key is treated as a new version.
        order_by: Output or source columns that order the versions of a natural key, oldest first.
        lookups: Tables inner-joined to the source, in order. Unmatched rows are dropped.
        rename: Source columns to rename before the column mapping is applied.
        drop: Source columns to drop. A missing column raises an error.
        exclude: Columns to drop from the source and from every lookup, where present.
        derive: Adds derived columns after the lookup joins.
        trace: Source columns that are not stored but help trace a rejected row to its source.
        dimension: Whether the table is a dimension, which is written before the fact tables.
        comes_whole: Whether every extract is a full snapshot, so only the initial load writes it.
    """

    name: str
    source: str
    columns: Sequence[str]
    natural_key: Sequence[str] = ()
    order_by: Sequence[str] = ()
    lookups: Sequence[Lookup] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    exclude: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    trace: Sequence[str] = ()
    dimension: bool = False
    comes_whole: bool = False

    @property
    def surrogate_key(self) -> str:
        """The surrogate key name: `SK_` plus a single-column natural key, else the table name."""
        return link_column_name(
            self.natural_key[0] if len(self.natural_key) == 1 else self.name
        )


@dataclass(frozen=True)
class Link:
    """A foreign key. `foreign_table` and `foreign_column` default to `table` and `column`."""

    table: str
    column: str
    foreign_table: str = ""
    foreign_column: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "foreign_table", self.foreign_table or self.table)
        object.__setattr__(self, "foreign_column", self.foreign_column or self.column)


@dataclass(frozen=True)
class StarModel:
    """A star schema. The definition is validated on construction, before any data is read."""

    vocabulary: ColumnMapping
    tables: Sequence[Table]
    links: Sequence[Link] = ()
    reconciled: Sequence[ReconciledSource] = ()

    def __post_init__(self) -> None:
        if len({table.name for table in self.tables}) < len(self.tables):
            raise ModelError("two tables have the same name")
        for table in self.tables:
            _require_known_columns(
                table.columns, self.vocabulary.types, "the vocabulary"
            )
            _require_known_columns(table.natural_key, table.columns, table.name)
        for link in self.links:
            table, foreign_table = self.table(link.table), self.table(
                link.foreign_table
            )
            _require_known_columns([link.column], table.columns, table.name)
            _require_known_columns(
                [link.foreign_column], foreign_table.columns, foreign_table.name
            )
            if link_column_name(link.column) == table.surrogate_key:
                raise ModelError(
                    f"{table.surrogate_key} is both key and link of {table.name}"
                )

    @classmethod
    def from_json(cls, path: str | Path) -> StarModel:
        """Load a model from JSON with the fields of `Table`, `Link` and `ReconciledSource`.

        The "vocabulary" entry is the path of the column mapping JSON file, relative to this one.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        tables = [
            Table(
                **table
                | {"lookups": [Lookup(**entry) for entry in table.get("lookups", [])]}
            )
            for table in config["tables"]
        ]
        reconciled = [
            ReconciledSource(
                **entry | {"sides": {k: Input(**v) for k, v in entry["sides"].items()}}
            )
            for entry in config.get("reconciled", [])
        ]
        links = [Link(**link) for link in config.get("links", [])]
        column_mapping = ColumnMapping.from_json(
            Path(path).parent / config["vocabulary"]
        )
        return cls(column_mapping, tables, links, reconciled)

    def table(self, name: str) -> Table:
        """Return the table with the given name."""
        for table in self.tables:
            if table.name == name:
                return table
        raise ModelError(f"the model has no table {name}")

    def links_from(self, table_name: str) -> list[Link]:
        """Return a table's foreign keys, in column order."""
        return [link for link in self.links if link.table == table_name]

    def link_columns(self, table_name: str) -> list[str]:
        """Return the names of a table's foreign key columns."""
        return [link_column_name(link.column) for link in self.links_from(table_name)]

    def schema(self, name: str) -> StructType:
        """Return a table's schema: surrogate key, load time, data columns and foreign keys."""
        table = self.table(name)
        types = {table.surrogate_key: "bigint", LOAD_TIME_COLUMN: "timestamp_ntz"}
        types |= {
            column: self.vocabulary.types[column].spark_type for column in table.columns
        }
        types |= dict.fromkeys(self.link_columns(name), "bigint")
        return StructType.fromDDL(
            ", ".join(f"{quoted(c)} {dtype}" for c, dtype in types.items())
        )

    def rebuilt_with(
        self, names: Collection[str], stored: Container[str] = ()
    ) -> list[Table]:
        """Return the named tables and those to build with them to keep referential integrity.

        This transitively adds referenced tables that are not `stored` yet, and stored tables that
        reference a rebuilt one, since a rebuild assigns new surrogate keys.
        """
        requested = {self.table(name).name for name in names}
        required = set(requested)
        for link in self.links:
            if link.table in requested and link.foreign_table not in stored:
                required.add(link.foreign_table)
            if link.foreign_table in requested and link.table in stored:
                required.add(link.table)
        if required != requested:
            return self.rebuilt_with(required, stored)
        return [table for table in self.tables if table.name in requested]

    def only(self, *names: str) -> StarModel:
        """Return the model restricted to the named tables and those they transitively reference."""
        tables = self.rebuilt_with(names)
        links = [link for table in tables for link in self.links_from(table.name)]
        return replace(self, tables=tables, links=links)


def _require_known_columns(
    columns: Sequence[str], known: Sequence[str] | Mapping, owner: str
) -> None:
    unknown = [column for column in columns if column not in known]
    if unknown:
        raise ModelError(f"{owner} has no columns {unknown}")
