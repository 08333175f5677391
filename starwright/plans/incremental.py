"""Incremental loads and repairs for an existing star schema."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.columns import (
    exclude_columns,
    align_column_types,
    select_columns,
    union_all,
)
from starwright.operators.joins import inner_join, lacking, matching
from starwright.operators.links import is_unresolved, add_unresolved_link
from starwright.operators.validation import (
    REASONS,
    Validation,
    require_no_rejected_rows,
)
from starwright.operators.versions import latest, filter_new_or_changed
from starwright.plans.keys import (
    RESOLVED_PARTITION,
    KeyAssigner,
    partition_by_link_state,
    resolve_links,
    plan_writes,
)
from starwright.plans.model import LOAD_TIME_COLUMN, Link, Sources, StarModel, Table
from starwright.plans.prepare import (
    ReconciledSources,
    conform_all,
    inferred_table_name,
    rejected_table_name,
    add_load_time,
)
from starwright.session import run_concurrently, run_steps_concurrently
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction, Warehouse

# Takes a validation of rejected rows and returns replacement expressions by column name.
Repair = Callable[[Validation], dict[str, Column]]

_ROW = "_row"
_RANK = "_rank"


class IncrementalLoad:
    """The steps of one incremental load. Each step sees the changes made by earlier steps."""

    def __init__(
        self,
        model: StarModel,
        txn: Transaction,
        load_time: datetime,
        scratch: Scratch,
        strict: bool = False,
    ) -> None:
        self.model = model
        self.change = txn
        self._load_time = load_time
        self._scratch = scratch
        self._strict = strict

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist, deriving its types from column suffixes."""
        self.change.create(name, self.model.schema(name))

    def append(
        self, names: str | Collection[str], sources: Sources, *, link: bool = False
    ) -> None:
        """Append all valid rows to one or more tables, creating any that do not exist.

        Surrogate keys continue from the highest stored key, and a row with an existing natural key
        becomes a new version. All tables are validated before any is written. Links in the new
        rows are left unresolved unless `link` is set.
        """
        with self._conformed(
            [names] if isinstance(names, str) else names, sources
        ) as conformed:
            self._append_conformed(conformed, self.model.links if link else ())

    def append_changes(self, name: str, sources: Sources) -> None:
        """Append the latest valid row per key, unless it equals the latest stored version.

        Re-extracting unchanged rows creates no new versions, so the load is idempotent.
        """
        table = self.model.table(name)
        self.create(name)
        with self._conformed([name], sources) as conformed:
            validation = self._validate(table, conformed[name])
            rejected_df = add_load_time(validation.rejected(), self._load_time)
            if rejected_table_name(name) in self.change:
                stored_rejected_df = self.change.read(rejected_table_name(name))
                rejected_df = DataFrame.exceptAll(
                    *align_column_types(rejected_df, stored_rejected_df)
                )
            if self._strict:
                require_no_rejected_rows(rejected_df, name)
            self._set_aside(name, rejected_df)

            latest_df = latest(
                validation.typed(), table.natural_key, table.order_by or table.columns
            )
            current_df = latest(
                self.change.read(name), table.natural_key, table.surrogate_key
            )
            changed_df = filter_new_or_changed(
                latest_df, current_df, table.natural_key, table.columns
            )
            self._append_fitting(table, changed_df)

    def relink(self) -> None:
        """Resolve all unresolved links whose target row now exists, across all stored tables.

        The resolved partition is neither read nor rewritten, and a second call writes nothing.
        """
        links = self._stored_links()
        # Resolving links never changes keys, so the current tables remain valid lookup targets.
        targets = {
            link.foreign_table: self.change.read(link.foreign_table) for link in links
        }

        def relink_table(name: str) -> None:
            table_links = [link for link in links if link.table == name]
            df = self.change.take_files(
                name,
                partial(_filter_resolvable_rows, table_links, targets),
                RESOLVED_PARTITION,
            )
            if df is not None:
                df = resolve_links(self.model, df, table_links, targets.__getitem__)
                self.change.append(name, *partition_by_link_state(self.model, name, df))

        run_concurrently(
            self.change.spark, relink_table, {link.table for link in links}
        )

    def infer_members(self, name: str) -> None:
        """Append an inferred member (a key-only placeholder) for each referenced but missing key."""
        table = self.model.table(name)
        (key,) = table.natural_key
        stored_df = self.change.read(name)
        unresolved_key_dfs = [
            self.change.read(link.table)
            .filter(is_unresolved(link.column))
            .select(F.col(link.column).alias(key))
            for link in self._stored_links()
            if (link.foreign_table, link.foreign_column) == (name, key)
        ]
        if not unresolved_key_dfs:
            return
        missing_keys_df = lacking(
            union_all(unresolved_key_dfs).distinct(), stored_df, key
        )
        placeholders_df = union_all(
            [stored_df.select(*table.columns).limit(0), missing_keys_df], pad=True
        )
        inserted_df = self._append_fitting(replace(table, order_by=()), placeholders_df)
        inferred_df = select_columns(
            inserted_df, [table.surrogate_key, LOAD_TIME_COLUMN, key]
        )
        self.change.append(
            inferred_table_name(name), inferred_df.withColumn("completed", F.lit(False))
        )

    def complete_members(self, name: str, sources: Sources) -> None:
        """Like `append`, but the earliest row for an inferred member updates it in place.

        The member keeps its surrogate key and load time, so existing links from facts stay valid.
        """
        if inferred_table_name(name) not in self.change:
            return self.append(name, sources)
        table = self.model.table(name)
        inferred_df = self.change.read(inferred_table_name(name))
        with self._conformed([name], sources) as conformed:
            # Materialize to keep row IDs stable, so exactly one of any duplicates becomes the update.
            numbered_df = conformed[name].withColumn(
                _ROW, F.monotonically_increasing_id()
            )
            incoming_df = self._scratch.stage(numbered_df)
            window = Window.partitionBy(*table.natural_key).orderBy(
                *table.order_by, _ROW
            )
            typed_df = self._validate(table, incoming_df).typed()
            ranked_df = typed_df.withColumn(_RANK, F.row_number().over(window))
            earliest_df = ranked_df.filter(f"{_RANK} = 1")
            pending_df = inferred_df.filter("NOT completed")
            updates_df = self._scratch.stage(
                inner_join(earliest_df, pending_df, table.natural_key)
            )
            self._append_conformed(
                {name: lacking(incoming_df, updates_df, _ROW).drop(_ROW)}, ()
            )

        for link in self.model.links_from(name):
            updates_df = add_unresolved_link(updates_df, link.column)
        self._overwrite(name, table.surrogate_key, updates_df)
        completed_df = updates_df.withColumn("completed", F.lit(True))
        self._overwrite(inferred_table_name(name), table.surrogate_key, completed_df)

    def replay_rejected(self, name: str, repair: Repair) -> None:
        """Apply `repair` to a table's rejected rows, revalidate them and append the valid ones.

        Valid rows are keyed and linked like new rows and removed from the rejected table, so none
        is loaded twice. The rest remain there with their original raw values and reasons.
        """
        table = self.model.table(name)
        rejected_df = self.change.read(rejected_table_name(name))
        raw_df = exclude_columns(
            rejected_df.withColumn(_ROW, F.struct("*")), [LOAD_TIME_COLUMN, REASONS]
        )
        repaired_df = self._scratch.stage(
            raw_df.withColumns(repair(self._validate(table, raw_df)))
        )
        validation = self._validate(table, repaired_df)
        if not validation.accepted().isEmpty():
            self._append_fitting(
                table, validation.accepted().drop(_ROW), self.model.links
            )
            self.change.replace(
                rejected_table_name(name), validation.rejected().select(f"{_ROW}.*")
            )

    def drop(self, names: Collection[str]) -> None:
        """Drop the tables, if they exist, along with their rejected and inferred side tables."""
        for name in names:
            for table_name in (
                name,
                rejected_table_name(name),
                inferred_table_name(name),
            ):
                self.change.drop(table_name)

    def load_absent(self, sources: Sources) -> list[str]:
        """Load the tables missing from the warehouse and return their names.

        Their surrogate keys restart at 1, so every stored link to them is recomputed, even if it
        was already resolved.
        """
        missing_tables = [
            table.name for table in self.model.tables if table.name not in self.change
        ]
        self.append(missing_tables, sources, link=True)
        inbound_links = (
            link for link in self.model.links if link.foreign_table in missing_tables
        )
        stale_links = [
            link for link in inbound_links if link.table not in missing_tables
        ]
        targets = {
            link.foreign_table: self.change.read(link.foreign_table)
            for link in stale_links
        }

        def rebuild_links(name: str) -> None:
            df = self.change.read(name)
            table_links = [link for link in stale_links if link.table == name]
            for link in table_links:
                df = add_unresolved_link(df, link.column)
            df = resolve_links(self.model, df, table_links, targets.__getitem__)
            self.change.replace(name, *partition_by_link_state(self.model, name, df))

        run_concurrently(
            self.change.spark, rebuild_links, {link.table for link in stale_links}
        )
        return missing_tables

    @contextmanager
    def _conformed(
        self, names: Collection[str], sources: Sources
    ) -> Iterator[dict[str, DataFrame]]:
        """Yield the conformed tables, then quarantine source conflicts if the block succeeds."""
        tables = list(map(self.model.table, names))
        reconciled = ReconciledSources(self.model, tables, sources, self._scratch)
        conformed = conform_all(self.change.spark, self.model, tables, reconciled)
        if self._strict:
            reconciled.require_no_conflicts()
        yield conformed
        reconciled.store_conflicts(self.change)

    def _append_conformed(
        self, conformed: Mapping[str, DataFrame], links: Sequence[Link]
    ) -> None:
        writes = []
        for name, keyed_table in self._keying(self.model, conformed).run(links).items():
            if self._strict:
                require_no_rejected_rows(keyed_table.rejected, name)
            writes.append(partial(self._store, name, keyed_table.rows))
            writes.append(partial(self._set_aside, name, keyed_table.rejected))
        run_steps_concurrently(self.change.spark, *writes)

    def _append_fitting(
        self, table: Table, rows: DataFrame, links: Sequence[Link] = ()
    ) -> DataFrame:
        """Assign keys to validated rows in `table`'s sort order, then append and return them."""
        tables = [
            table if other.name == table.name else other for other in self.model.tables
        ]
        key_assigner = self._keying(
            replace(self.model, tables=tables), {table.name: rows}
        )
        keyed_df = key_assigner.run(links)[table.name].rows
        self._store(table.name, keyed_df)
        return keyed_df

    def _keying(
        self, model: StarModel, conformed: Mapping[str, DataFrame]
    ) -> KeyAssigner:
        required_tables = {
            *conformed,
            *(link.foreign_table for link in model.links if link.table in conformed),
        }
        non_empty_tables = [
            name
            for name in required_tables
            if name in self.change and self.change.paths(name)
        ]
        stored = {name: self.change.read(name) for name in non_empty_tables}
        return KeyAssigner(model, conformed, stored, self._load_time, self._scratch)

    def _store(self, name: str, rows: DataFrame) -> None:
        self.create(name)
        for write_args in plan_writes(self.model, name, rows):
            self.change.append(name, *write_args)

    def _set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows. Raw columns whose type drifts between loads become strings."""
        rejected_table = rejected_table_name(name)
        if rejected_table in self.change:
            stored_df = self.change.read(rejected_table)
            rejected_df, aligned_stored_df = align_column_types(rejected_df, stored_df)
            if aligned_stored_df.dtypes != stored_df.dtypes:
                self.change.replace(rejected_table, aligned_stored_df)
        self.change.append(rejected_table, rejected_df)

    def _overwrite(self, name: str, key: str, rows: DataFrame) -> None:
        """Replace the stored rows that match `rows` on `key`."""
        stored_df = self.change.take_files(name, lambda df: matching(df, rows, key))
        if stored_df is not None:
            unchanged_df = lacking(stored_df, rows, key)
            self.change.append(
                name, unchanged_df.union(select_columns(rows, stored_df.columns))
            )

    def _validate(self, table: Table, rows: DataFrame) -> Validation:
        return self.model.vocabulary.validate(rows, table.natural_key)

    def _stored_links(self) -> list[Link]:
        return [
            link
            for link in self.model.links
            if link.table in self.change and link.foreign_table in self.change
        ]


@contextmanager
def incremental_load(
    model: StarModel, warehouse: Warehouse, load_time: datetime, *, strict: bool = False
) -> Iterator[IncrementalLoad]:
    """Yield an `IncrementalLoad` whose steps are committed atomically if the block succeeds."""
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        yield IncrementalLoad(model, txn, load_time, scratch, strict)


def _filter_resolvable_rows(
    links: list[Link], targets: Mapping[str, DataFrame], rows: DataFrame
) -> DataFrame:
    """Return the rows with an unresolved link whose target row now exists."""

    def filter_by_link(link: Link) -> DataFrame:
        unresolved_df = rows.filter(is_unresolved(link.column))
        target_keys_df = targets[link.foreign_table].select(
            F.col(link.foreign_column).alias(link.column)
        )
        return matching(
            unresolved_df, target_keys_df, link.column, keys_like=unresolved_df
        )

    return union_all(map(filter_by_link, links))
