"""Surrogate key assignment and link (foreign key) resolution. Nothing here is committed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import quoted
from starwright.operators.columns import select_columns, union_all
from starwright.operators.links import (
    UNRESOLVED,
    link_column_name,
    needs_shuffle,
    add_unresolved_link,
    resolve_link,
)
from starwright.operators.ordering import RUN_BYTES, add_row_numbers
from starwright.operators.sizing import fits_broadcast, estimate_input_bytes
from starwright.operators.validation import READ_ERROR, Validation
from starwright.plans.model import LOAD_TIME_COLUMN, Link, Sources, StarModel, Table
from starwright.plans.prepare import add_load_time
from starwright.session import run_concurrently
from starwright.storage.scratch import Scratch

_REJECTED = "_rejected"
_REFERENCE = "_reference"

_LINK_STATE = "links"
RESOLVED_PARTITION = f"{_LINK_STATE}=settled"


@dataclass(frozen=True)
class KeyedTable:
    """A table's valid rows in the warehouse schema, and its rejected rows."""

    rows: DataFrame
    rejected: DataFrame


def assign_keys(
    model: StarModel,
    table: Table,
    conformed: DataFrame,
    load_time: datetime,
    scratch: Scratch,
    *,
    after: int = 0,
    carry: Iterable[str] = (),
    targets: Mapping[Link, DataFrame] | None = None,
) -> KeyedTable:
    """Validate and cast conformed rows, and assign surrogate keys in natural key order.

    Keys start at `after` + 1. Rejected rows sort last, so one pass over the source yields both
    valid and rejected rows. Links in `targets` are resolved against the given keyed DataFrames
    before the sort; the rest are left unresolved. Columns in `carry` are kept after those of the
    warehouse schema.
    """
    targets = targets or {}
    output_columns = [*model.schema(table.name).names, *carry]
    validation = model.vocabulary.validate(conformed, table.natural_key)
    flagged_df = conformed.withColumn(_REJECTED, ~validation.fits())
    # Trace columns are stored only for rejected rows, so null them elsewhere to shrink the sort.
    trace_columns = (
        set(table.trace)
        .intersection(conformed.columns)
        .difference(output_columns, table.order_by)
    )
    flagged_df = flagged_df.withColumns(
        {c: F.when(F.col(_REJECTED), F.col(quoted(c))) for c in trace_columns}
    )
    is_parsed = READ_ERROR in conformed.columns
    if targets:
        source_df = scratch.stage(flagged_df, compact=True) if is_parsed else flagged_df
        flagged_df = _link_raw_rows(model, source_df, validation, targets)
    # Joined rows are not worth staging: the sort's sampling reuses their shuffles and broadcasts.
    sort_order = _key_order(table, validation)
    is_expensive = is_parsed and not targets
    numbered_df = add_row_numbers(
        flagged_df, sort_order, table.surrogate_key, scratch, after, costly=is_expensive
    )
    timestamped_df = add_load_time(numbered_df, load_time)

    valid_df = validation.typed(timestamped_df.filter(f"NOT {_REJECTED}"))
    for link in model.links_from(table.name):
        valid_df = (
            valid_df if link in targets else add_unresolved_link(valid_df, link.column)
        )
    rejected_df = select_columns(
        timestamped_df.filter(_REJECTED), [LOAD_TIME_COLUMN, *conformed.columns]
    )
    return KeyedTable(
        select_columns(valid_df, output_columns), validation.rejected(rejected_df)
    )


def resolve_links(
    model: StarModel, rows: DataFrame, links: Iterable[Link], get_keyed_df: Sources
) -> DataFrame:
    """Resolve the given links in `rows` against the tables returned by `get_keyed_df`."""
    linked_df = rows
    for link in links:
        target_df = get_keyed_df(link.foreign_table)
        surrogate_key = model.table(link.foreign_table).surrogate_key
        linked_df = resolve_link(
            linked_df,
            link.column,
            target_df,
            link.foreign_column,
            surrogate_key,
            keys_like=rows,
        )
    return linked_df


def partition_by_link_state(
    model: StarModel, table: str, rows: DataFrame
) -> tuple[DataFrame, str | None]:
    """Return the rows to write and the partition column that isolates rows with unresolved links.

    Linking late-arriving rows then reads and rewrites only that partition, regardless of how much
    history the table holds. The partition column is None if the table has no links.
    """
    link_columns = model.link_columns(table)
    if not link_columns:
        return rows, None
    has_unresolved_link = F.lit(UNRESOLVED).isin(*map(F.col, link_columns))
    return (
        rows.withColumn(
            _LINK_STATE, F.when(has_unresolved_link, "open").otherwise("settled")
        ),
        _LINK_STATE,
    )


def plan_writes(
    model: StarModel, table: str, keyed_df: DataFrame
) -> list[tuple[DataFrame, str | None]]:
    """Apply `partition_by_link_state` to newly keyed rows, with one write per state if large.

    A partitioned write makes each task sort all its rows. Scanning the input twice instead needs
    no extra memory or disk, unless the table links to itself and the self-join would be reshuffled.
    """
    df, partition_column = partition_by_link_state(model, table, keyed_df)
    is_self_referencing = any(
        link.foreign_table == table for link in model.links_from(table)
    )
    if (
        not partition_column
        or is_self_referencing
        or (estimate_input_bytes(keyed_df) or 0) <= RUN_BYTES
    ):
        return [(df, partition_column)]
    return [
        (
            df.filter(F.col(partition_column) == state).withColumn(
                partition_column, F.lit(state)
            ),
            partition_column,
        )
        for state in ("settled", "open")
    ]


@dataclass(frozen=True)
class KeyAssigner:
    """Assigns keys and resolves links for `incoming` conformed tables, given the `stored` rows.

    Joining to a large table may require a shuffle, which would lose the key order, so large target
    tables are keyed first. If even a target's keys are too large to broadcast, the link is resolved
    before the sort, so that output files have non-overlapping key ranges. All other links are
    resolved afterwards, which keeps them out of the sort and its staged runs.
    """

    model: StarModel
    incoming: Mapping[str, DataFrame]
    stored: Mapping[str, DataFrame]
    load_time: datetime
    scratch: Scratch
    _keyed: dict[str, KeyedTable] = field(default_factory=dict, init=False)

    def run(self, links: Sequence[Link]) -> dict[str, KeyedTable]:
        """Assign keys to each incoming table and resolve the `links` whose target is available."""
        if not self.incoming:
            return {}
        spark = next(iter(self.incoming.values())).sparkSession
        available_tables = self.incoming.keys() | self.stored.keys()
        links = [
            link
            for link in links
            if link.table in self.incoming and link.foreign_table in available_tables
        ]
        cross_table_links = (link for link in links if link.table != link.foreign_table)
        large_target_links = [
            link for link in cross_table_links if self._is_large(link.foreign_table)
        ]

        # Schedule the largest tables first, so that small ones use the idle capacity.
        pending = sorted(
            self.incoming,
            key=lambda name: -(estimate_input_bytes(self.incoming[name]) or 0),
        )
        while pending:
            blocked = {
                link.table
                for link in large_target_links
                if link.foreign_table in pending
            }
            # If a dependency cycle between large tables blocks everything, run all pending tables.
            batch = [name for name in pending if name not in blocked] or pending
            ready_links = (
                link
                for link in large_target_links
                if link.table in batch and link.foreign_table not in pending
            )
            pre_sort_links = list(filter(self._needs_shuffle, ready_links))
            keyed_tables = run_concurrently(
                spark, lambda name: self._assign_keys(name, pre_sort_links), batch
            )
            self._keyed.update(zip(batch, keyed_tables))
            pending = [name for name in pending if name not in batch]
            links = [link for link in links if link not in pre_sort_links]

        linked_tables = run_concurrently(
            spark, lambda name: self._linked(name, links), self._keyed
        )
        return dict(zip(self._keyed, linked_tables))

    def _assign_keys(self, name: str, links: list[Link]) -> KeyedTable:
        table = self.model.table(name)
        return assign_keys(
            self.model,
            table,
            self.incoming[name],
            self.load_time,
            self.scratch,
            after=self._highest_key(table),
            targets={
                link: self._all_rows(link.foreign_table)
                for link in links
                if link.table == name
            },
        )

    def _linked(self, name: str, links: list[Link]) -> KeyedTable:
        keyed_table = self._keyed[name]
        table_links = [link for link in links if link.table == name]
        return replace(
            keyed_table,
            rows=resolve_links(
                self.model, keyed_table.rows, table_links, self._all_rows
            ),
        )

    def _all_rows(self, name: str) -> DataFrame:
        dfs = [self.stored[name]] if name in self.stored else []
        return union_all([*dfs, self._keyed[name].rows] if name in self._keyed else dfs)

    def _is_large(self, name: str) -> bool:
        dfs = (
            tables[name] for tables in (self.incoming, self.stored) if name in tables
        )
        return not all(map(fits_broadcast, dfs))

    def _needs_shuffle(self, link: Link) -> bool:
        surrogate_key = self.model.table(link.foreign_table).surrogate_key
        return needs_shuffle(
            self._all_rows(link.foreign_table), link.foreign_column, surrogate_key
        )

    def _highest_key(self, table: Table) -> int:
        """Return the highest stored surrogate key, or 0 if there is none.

        The highest key is at least the row count, so predicate pushdown on that bound lets Parquet
        skip nearly all the data.
        """
        if table.name not in self.stored:
            return 0
        stored_df = self.stored[table.name]
        key = F.col(table.surrogate_key)
        candidates_df = (
            stored_df
            if fits_broadcast(stored_df)
            else stored_df.filter(key >= stored_df.count())
        )
        return candidates_df.agg(F.max(key)).first()[0] or 0


def _link_raw_rows(
    model: StarModel,
    rows: DataFrame,
    validation: Validation,
    targets: Mapping[Link, DataFrame],
) -> DataFrame:
    """Add resolved links to rows whose join keys have not been cast yet."""
    linked_df = rows
    for link, target_df in targets.items():
        typed_join_key = {_REFERENCE: validation.converted(link.column)}
        linked_df = resolve_link(
            add_unresolved_link(linked_df.withColumns(typed_join_key), _REFERENCE),
            _REFERENCE,
            target_df,
            link.foreign_column,
            model.table(link.foreign_table).surrogate_key,
            keys_like=rows.withColumns(typed_join_key),
        ).withColumnRenamed(link_column_name(_REFERENCE), link_column_name(link.column))
    return linked_df.drop(_REFERENCE)


def _key_order(table: Table, validation: Validation) -> list[Column]:
    """Return sort columns that put valid rows in their declared order and rejected rows last."""
    sort_columns = [
        validation.converted(name) for name in (*table.natural_key, *table.order_by)
    ]
    rejected_last = F.col(_REJECTED)
    if table.natural_key:
        # Spark sorts much faster when the first column has high cardinality, unlike a boolean flag.
        rejected_last = F.when(~F.col(_REJECTED), sort_columns[0]).asc_nulls_last()
    # Break ties with a row hash so that key assignment is deterministic across runs.
    return [rejected_last, *sort_columns, F.xxhash64(*validation.frame.columns)]
