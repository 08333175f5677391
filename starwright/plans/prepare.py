"""Transformations that prepare source data for loading. Nothing here commits to the warehouse."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import wall_clock
from starwright.functions.text import quoted
from starwright.operators.columns import (
    drop_required_columns,
    exclude_columns,
    select_columns,
    rename_columns,
    require_columns,
    require_column_count,
)
from starwright.operators.joins import flatten
from starwright.operators.reconcile import Reconciliation, reconcile
from starwright.operators.validation import READ_ERROR
from starwright.plans.model import (
    LOAD_TIME_COLUMN,
    Input,
    ReconciledSource,
    Sources,
    StarModel,
    Table,
)
from starwright.session import run_concurrently
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction


def rejected_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows."""
    return f"rejected/{table_name}"


def inferred_table_name(table_name: str) -> str:
    """Return the name of the table that tracks inferred members' keys and `completed` flags."""
    return f"inferred/{table_name}"


def conflicts_table_name(source_name: str) -> str:
    """Return the name of the quarantine table for a reconciled source's conflicting keys."""
    return f"conflicts/{source_name}"


def read_input(spec: Input, sources: Sources) -> DataFrame:
    """Read a source table and apply its configured column renames."""
    return rename_columns(sources(spec.source), spec.rename)


def reconcile_source(spec: ReconciledSource, sources: Sources) -> Reconciliation:
    """Read both sides of a reconciled source and match their rows by key."""
    left_df, right_df = (read_input(side, sources) for side in spec.sides.values())
    return reconcile(left_df, right_df, spec.key, tuple(spec.sides))


class ReconciledSources:
    """Extends `sources` with the merged output of each reconciled source that `tables` read.

    If `scratch` is given, each reconciliation is materialized once and reused by later steps.
    """

    def __init__(
        self,
        model: StarModel,
        tables: Iterable[Table],
        sources: Sources,
        scratch: Scratch | None = None,
    ) -> None:
        used = {spec.source for table in tables for spec in (table, *table.lookups)}
        self._sources, self._scratch = sources, scratch
        self._declared = {
            entry.name: entry for entry in model.reconciled if entry.name in used
        }
        self._locks = {name: Lock() for name in self._declared}
        self._lined_up: dict[str, Reconciliation] = {}

    def __call__(self, name: str) -> DataFrame:
        if name in self._declared:
            return self._reconciliation(name).merged()
        return self._sources(name)

    def require_no_conflicts(self) -> None:
        """Raise an error on the first reconciliation that has conflicts."""
        for name in self._declared:
            self._reconciliation(name).require_no_conflicts(name)

    def store_conflicts(self, txn: Transaction) -> None:
        """Quarantine the conflicting keys, along with the rows from both sides."""

        def write_conflicts(name: str) -> None:
            txn.replace(
                conflicts_table_name(name), self._reconciliation(name).conflicts()
            )

        run_concurrently(txn.spark, write_conflicts, self._declared)

    def _reconciliation(self, name: str) -> Reconciliation:
        with self._locks[name]:
            if name not in self._lined_up:
                reconciliation = reconcile_source(self._declared[name], self._sources)
                if self._scratch:
                    # Sort by key so that the three copies of the key compress to almost nothing.
                    pairs_df = reconciliation.pairs.sortWithinPartitions(
                        quoted(reconciliation.key)
                    )
                    reconciliation = Reconciliation(
                        self._scratch.stage(pairs_df, compact=True)
                    )
                self._lined_up[name] = reconciliation
            return self._lined_up[name]


def join_lookups(table: Table, sources: Sources) -> DataFrame:
    """Join a table's source to its lookups, without applying the column mapping."""
    source_df = drop_required_columns(sources(table.source), table.drop, table.source)
    source_df = exclude_columns(rename_columns(source_df, table.rename), table.exclude)
    lookups = [
        (exclude_columns(read_input(lookup, sources), table.exclude), lookup.on)
        for lookup in table.lookups
    ]
    joined_df = flatten(source_df, lookups)
    return table.derive(joined_df) if table.derive else joined_df


def conform(model: StarModel, table: Table, sources: Sources) -> DataFrame:
    """Select the declared columns, without casting, plus the ordering and trace columns.

    The columns retained by the column mapping must exactly match the declared columns.
    """
    renamed_df = model.vocabulary.rename(join_lookups(table, sources))
    mapped_df = require_column_count(
        model.vocabulary.keep_vetted(renamed_df), len(table.columns), table.name
    )
    require_columns(mapped_df, table.columns, table.name)
    extra_columns = [
        *table.order_by,
        *table.trace,
        *{READ_ERROR}.intersection(renamed_df.columns),
    ]
    require_columns(renamed_df, extra_columns, table.source)
    return select_columns(renamed_df, dict.fromkeys([*table.columns, *extra_columns]))


def conform_all(
    spark: SparkSession, model: StarModel, tables: Sequence[Table], sources: Sources
) -> dict[str, DataFrame]:
    """Return the conformed DataFrames by table name. Any schema mismatch fails the whole call."""
    conformed_dfs = run_concurrently(
        spark, lambda table: conform(model, table, sources), tables
    )
    return {table.name: df for table, df in zip(tables, conformed_dfs)}


def add_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Prepend the load time column. Using one timestamp per load keeps it reproducible."""
    return df.select(wall_clock(load_time).alias(LOAD_TIME_COLUMN), "*")
