"""Copy-on-write upserts into stored tables, rewriting only the affected files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lacking, matching
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Snapshot, Transaction


class MergeBatch:
    """A materialized batch of incoming rows and their `key` range. Null keys never match."""

    def __init__(self, rows: DataFrame, key: str, scratch: Scratch) -> None:
        self.key = key
        self.rows, self._range = scratch.stage_measured(
            rows, low=F.min(key), high=F.max(key)
        )

    def near(self, stored: DataFrame) -> DataFrame:
        """Filter stored rows to the batch's key range, enabling Parquet data skipping."""
        return stored.filter(
            F.col(self.key).between(self._range["low"], self._range["high"])
        )

    def find_in(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in the batch."""
        return matching(self.near(stored), self.rows, self.key)

    def unseen(self, snapshot: Snapshot, table: str) -> DataFrame:
        """Return the batch rows whose key is not yet in the table."""
        if table not in snapshot:
            return self.rows
        return lacking(self.rows, self.find_in(snapshot.read(table)), self.key)


def merge(
    txn: Transaction,
    table: str,
    batch: MergeBatch,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a table with the same columns. Both must have one row per key.

    `combine` reduces the union of stored and incoming rows to one row per key. Its input is
    range-partitioned by key, which colocates rows for `combine` and gives each new file a narrow
    key range for data skipping in later merges.
    """
    stored = txn.take_files(table, batch.find_in)
    if stored is None:
        txn.append(table, batch.rows.repartitionByRange(batch.key))
    else:
        txn.append(
            table, combine(stored.unionByName(batch.rows).repartitionByRange(batch.key))
        )
