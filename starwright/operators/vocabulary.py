"""Source-to-warehouse column mapping that drives renaming, column selection and typing."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import DataFrame

from starwright.functions.suffixes import SUFFIX_TYPES, ColumnType, get_column_type
from starwright.operators.columns import select_columns, rename_columns
from starwright.operators.validation import Validation


class ColumnMapping:
    """Maps source column names to warehouse names, each of which ends in a type suffix.

    Multiple source columns may map to the same warehouse name if no table contains more than one.
    """

    def __init__(
        self,
        names: Mapping[str, str],
        suffix_types: Mapping[str, ColumnType] = SUFFIX_TYPES,
    ) -> None:
        self.names = MappingProxyType(dict(names))
        self.types = MappingProxyType(
            {name: get_column_type(name, suffix_types) for name in names.values()}
        )

    @classmethod
    def from_json(cls, path: str | Path) -> ColumnMapping:
        """Load the mapping from a JSON file of source names to warehouse names."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def warehouse_name(self, column: str) -> str | None:
        """Return the column's warehouse name, or None if it is unmapped."""
        return self.names.get(column, column if column in self.types else None)

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename columns to their warehouse names, leaving unmapped columns unchanged."""
        return rename_columns(df, self.names)

    def keep_vetted(self, df: DataFrame) -> DataFrame:
        """Select the mapped warehouse columns, in input order. A valid suffix is not enough."""
        return select_columns(df, (name for name in df.columns if name in self.types))

    def validate(self, df: DataFrame, required: Collection[str] = ()) -> Validation:
        """Validate every mapped column, whether or not it has been renamed yet."""
        warehouse_names = {column: self.warehouse_name(column) for column in df.columns}
        types = {
            column: self.types[name] for column, name in warehouse_names.items() if name
        }
        return Validation(df, types, required)
