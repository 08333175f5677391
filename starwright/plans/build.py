"""Full rebuild of a star schema."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import quoted
from starwright.operators.sizing import TASK_BYTES, estimate_input_bytes
from starwright.operators.validation import (
    require_no_rejected_rows,
    require_unique_keys,
)
from starwright.plans.keys import KeyedTable, KeyAssigner, plan_writes
from starwright.plans.model import Sources, StarModel, Table
from starwright.plans.prepare import (
    ReconciledSources,
    conform_all,
    inferred_table_name,
    rejected_table_name,
)
from starwright.session import run_concurrently, run_steps_concurrently
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarSchemaBuilder:
    """Reconciles, flattens, validates, keys, links and writes every table in a model.

    All tables are validated before any is written, and table order does not matter. Key conflicts
    and rejected rows are quarantined in side tables; with `strict`, either one fails the build
    instead. `only` restricts the build to the given tables plus any that `StarModel.rebuilt_with`
    adds.
    """

    model: StarModel
    sources: Sources
    warehouse: Warehouse
    load_time: datetime
    strict: bool = False
    only: Collection[str] = ()

    def run(self) -> None:
        """Replace all tables atomically. On failure, the warehouse is left unchanged."""
        spark = self.warehouse.spark
        tables = self._tables()
        with Scratch(spark) as scratch:
            reconciled, conformed = self._conform(tables, scratch)
            keyed_tables = self._key(conformed, scratch)
            with self.warehouse.transaction() as txn:
                store_conflicts = partial(reconciled.store_conflicts, txn)
                run_steps_concurrently(
                    spark, store_conflicts, partial(self._store, keyed_tables, txn)
                )

    def run_resumably(self, build_id: str) -> None:
        """Commit each table separately, dimensions first, so an interrupted build can resume.

        Each table is committed with a marker that records the build ID. A rerun with the same
        `build_id` and sources skips those tables and links the rest to their stored keys.
        Uncommitted files never become part of a table. Until the build finishes, readers may see
        stale facts alongside rebuilt dimensions.

        Facts are keyed and committed in batches, so an interruption loses at most one batch.
        """
        spark = self.warehouse.spark
        markers = self.warehouse.snapshot().notes
        pending = [
            table
            for table in self._tables()
            if markers.get(_build_marker_key(table.name)) != build_id
        ]
        with Scratch(spark) as scratch:
            reconciled, conformed = self._conform(pending, scratch)
            first_batch, *later_batches = self._batches(conformed)
            deferred = {
                name: df for name, df in conformed.items() if name not in first_batch
            }
            checks = (partial(self._check_values, *item) for item in deferred.items())
            keyed_tables, *_ = run_steps_concurrently(
                spark, partial(self._key, first_batch, scratch), *checks
            )
            with self.warehouse.transaction() as txn:
                reconciled.store_conflicts(txn)
            self._publish_each(keyed_tables, build_id)
            for batch in later_batches:
                with Scratch(spark) as batch_scratch:
                    self._publish_each(self._key(batch, batch_scratch), build_id)

    def _tables(self) -> Sequence[Table]:
        if not self.only:
            return self.model.tables
        return self.model.rebuilt_with(self.only, self.warehouse.snapshot())

    def _batches(
        self, conformed: Mapping[str, DataFrame]
    ) -> Iterator[dict[str, DataFrame]]:
        """Yield the dimensions, then the facts by ascending size, each with the tables it links to.

        Facts that are too small to fully utilize the cluster are batched together.
        """
        sizes = {
            name: estimate_input_bytes(df) or TASK_BYTES
            for name, df in conformed.items()
        }
        dimensions = [name for name in conformed if self.model.table(name).dimension]
        fact_batches: list[list[str]] = []
        for name in sorted(
            (name for name in conformed if name not in dimensions), key=sizes.get
        ):
            if (
                not fact_batches
                or sum(map(sizes.get, [*fact_batches[-1], name])) > TASK_BYTES
            ):
                fact_batches.append([])
            fact_batches[-1].append(name)
        remaining = dict(conformed)
        for names in (dimensions, *fact_batches):
            required_tables = self.model.rebuilt_with(names)
            yield {
                table.name: remaining.pop(table.name)
                for table in required_tables
                if table.name in remaining
            }

    def _conform(
        self, tables: Sequence[Table], scratch: Scratch
    ) -> tuple[ReconciledSources, dict[str, DataFrame]]:
        """Conform the tables, running the cheap checks: schemas and conflicts between sources."""
        reconciled = ReconciledSources(self.model, tables, self.sources, scratch)
        conformed = conform_all(self.warehouse.spark, self.model, tables, reconciled)
        if self.strict:
            reconciled.require_no_conflicts()
        return reconciled, conformed

    def _check_values(self, name: str, rows: DataFrame) -> None:
        """Validate a table from a later batch up front, so errors surface before the first write."""
        validation = self.model.vocabulary.validate(
            rows, self.model.table(name).natural_key
        )
        if self.strict:
            require_no_rejected_rows(validation.rejected(), name)
        else:
            (invalid_count,) = rows.agg(F.count_if(~validation.fits())).first()
            log.info("%s will set %d rows aside", name, invalid_count)

    def _key(
        self, conformed: Mapping[str, DataFrame], scratch: Scratch
    ) -> dict[str, KeyedTable]:
        """Validate values, assign surrogate keys and stage the keyed tables in scratch space."""
        model = self.model
        snapshot = self.warehouse.snapshot()
        target_names = {
            link.foreign_table for link in model.links if link.table in conformed
        }
        stored = {
            name: snapshot.read(name) for name in target_names if name not in conformed
        }
        keyed_tables = KeyAssigner(
            model, conformed, stored, self.load_time, scratch
        ).run(model.links)
        if self.strict:
            for name in conformed:
                require_no_rejected_rows(keyed_tables[name].rejected, name)
        return keyed_tables

    def _publish_each(self, keyed_tables: dict[str, KeyedTable], build_id: str) -> None:
        def commit_table(table: Table) -> None:
            with self.warehouse.transaction() as txn:
                self._store({table.name: keyed_tables[table.name]}, txn)
                txn.notes[_build_marker_key(table.name)] = build_id

        spark = self.warehouse.spark
        tables = list(map(self.model.table, keyed_tables))
        run_concurrently(
            spark, commit_table, [table for table in tables if table.dimension]
        )
        run_concurrently(
            spark, commit_table, [table for table in tables if not table.dimension]
        )

    def _store(self, keyed_tables: dict[str, KeyedTable], txn: Transaction) -> None:
        """Write the tables while checking key uniqueness. If either fails, nothing is committed."""
        key_dfs, writes, rejected_writes = {}, [], []
        for name, table in keyed_tables.items():
            key = self.model.table(name).surrogate_key
            key_dfs[f"{name}.{key}"] = table.rows.select(quoted(key))
            writes.append(partial(self._replace, name, table.rows, txn))
            rejected_writes.append(
                partial(txn.replace, rejected_table_name(name), table.rejected)
            )
            txn.drop(inferred_table_name(name))
            txn.notes.pop(_build_marker_key(name), None)
        run_steps_concurrently(
            txn.spark, partial(require_unique_keys, key_dfs), *writes, *rejected_writes
        )
        log.info("wrote %s", ", ".join(keyed_tables))

    def _replace(self, name: str, rows: DataFrame, txn: Transaction) -> None:
        first_write, *remaining_writes = plan_writes(self.model, name, rows)
        txn.replace(name, *first_write)
        for write_args in remaining_writes:
            txn.append(name, *write_args)


def _build_marker_key(table: str) -> str:
    return f"built/{table}"
