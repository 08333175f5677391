"""Exactly-once processing of streaming micro-batches into a warehouse.

Records may be duplicated or arbitrarily late and must still count once, so no watermark could
safely evict entries from Spark's state store. The warehouse tables hold the state instead: each
micro-batch runs as a batch job that reads only the key ranges it needs, rewrites only the affected
files, and benefits from adaptive skew handling, which stateful streaming operators lack.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.columns import create_empty_df, union_all
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Snapshot, Transaction, Warehouse
from starwright.wholesale.extracts import Extracts

BATCH_BYTES = 256 * 2**30

ApplyBatch = Callable[[DataFrame, Transaction, Scratch], None]


class ExtractStreamer:
    """Streams the extracts in `source_dir` into the warehouse at `target`.

    By default it processes all available files, at most `batch_bytes` per micro-batch, and returns;
    the next run with the same `target` resumes from the checkpoint. If `every` is set to a trigger
    interval such as "5 minutes", it polls for new files until the stream is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        *,
        target: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        every: str | None = None,
    ) -> None:
        self.extracts = Extracts(spark, source_dir)
        self.warehouse = Warehouse(spark, target)
        self._batch_bytes = batch_bytes
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def stream(self, extract: str) -> DataFrame:
        """Read one extract as a streaming DataFrame."""
        return self.extracts.stream(extract, self._batch_bytes)

    def interleave(self, *extracts: str) -> DataFrame:
        """Union extracts into one stream so they advance together; see `filter_by_extract`."""
        struct_streams = (
            self.stream(name).selectExpr(f"struct(*) AS {name}") for name in extracts
        )
        return union_all(struct_streams, pad=True)

    def run(self, name: str, stream_df: DataFrame, apply_batch: ApplyBatch) -> Snapshot:
        """Call `apply_batch` on each micro-batch in a transaction and return the final snapshot.

        The batch ID is committed atomically with the batch's changes. If Spark replays the batch
        after a restart, its ID is already recorded and the batch is skipped.
        """
        batch_id_key = f"stream/{name}"

        def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(
                self.warehouse.spark
            ) as scratch, self.warehouse.transaction() as txn:
                last_batch_id = txn.notes.get(batch_id_key, batch_id - 1)
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"the checkpoint of {name} is older than its stored tables"
                    )
                if batch_id > last_batch_id:
                    apply_batch(batch_df, txn, scratch)
                    txn.notes[batch_id_key] = batch_id

        checkpoint_path = f"{self.warehouse.root.path}/_streams/{name}"
        writer = stream_df.writeStream.foreachBatch(apply_idempotently).trigger(
            **self._trigger
        )
        writer.start(checkpointLocation=checkpoint_path).awaitTermination()
        if batch_id_key not in self.warehouse.snapshot().notes:
            # No files have arrived yet. Apply an empty batch so the tables exist and can be read.
            apply_idempotently(
                create_empty_df(self.warehouse.spark, stream_df.schema), -1
            )
        return self.warehouse.snapshot()


def filter_by_extract(batch_df: DataFrame, extract: str) -> DataFrame:
    """Select and flatten one extract's rows from a micro-batch of an interleaved stream."""
    return batch_df.filter(f"{extract} IS NOT NULL").select(f"{extract}.*")
