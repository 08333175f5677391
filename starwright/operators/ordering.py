"""Global row numbers and running sums, without moving the whole table to a single partition."""

from collections.abc import Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.sizing import fits_broadcast, estimate_input_bytes
from starwright.storage.scratch import Scratch

_ORIGIN = "_origin"
_PARTITION_ID = "_run"
_PLACE = "_place"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = 2**33 - 1

# Sorting takes about ten times the rows' stored size in memory, so a larger partition would spill.
RUN_BYTES = 32 * 2**20

# Less stored input than this does not justify a separate partition.
MIN_PARTITION_BYTES = 2**20


class SortedRows:
    """A globally sorted table, range-partitioned into one sorted run per task.

    A row's global number is its position in its partition plus the row counts of all preceding
    partitions, so only one aggregate per partition is collected. The partitions are staged first:
    Spark samples the range boundaries, so recomputing them could move rows between partitions.

    Ties in `order_by` are broken by input partition ID. This spreads even a very large group of
    duplicates over many partitions and, unlike a random salt, gives the same partitioning when a
    task is retried. Results are deterministic if tied rows are interchangeable.

    Sampling scans the input a second time, so an input marked `costly` is staged first.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        scratch: Scratch,
        *,
        costly: bool = False,
    ) -> None:
        rows_df = df.withColumn(_ORIGIN, F.spark_partition_id())
        num_partitions = estimate_sort_partitions(rows_df)
        if num_partitions is None or (costly and num_partitions > 1):
            rows_df = scratch.stage(rows_df, compact=True)
            # The staged copy may compress better than its source but needs as much memory to sort.
            num_partitions = max(num_partitions or 1, estimate_sort_partitions(rows_df))
        sort_cols = [*order_by, _ORIGIN]
        rows_df = (
            rows_df.repartitionByRange(num_partitions, *sort_cols)
            if num_partitions > 1
            else rows_df.coalesce(1)
        )
        position = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION) + 1
        position_cols = {_PARTITION_ID: F.spark_partition_id(), _PLACE: position}
        rows_df = rows_df.sortWithinPartitions(*sort_cols).withColumns(position_cols)
        self._runs = scratch.stage(rows_df.drop(_ORIGIN), compact=True)
        self._last_run = num_partitions - 1

    def row_number(self) -> Column:
        """Return the global row number, starting at 1 with no gaps."""
        return self._before_run(F.count("*")) + F.col(_PLACE)

    def running_sum(self, column: str) -> Column:
        """Return the cumulative sum of `column` through the current row, treating nulls as zero."""
        window = (
            Window.partitionBy(_PARTITION_ID)
            .orderBy(_PLACE)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._before_run(F.sum(column)) + F.zeroifnull(
            F.sum(column).over(window)
        )

    def with_columns(self, columns: dict[str, Column]) -> DataFrame:
        """Return the rows with additional columns built from `row_number` and `running_sum`."""
        return self._runs.withColumns(columns).drop(_PARTITION_ID, _PLACE)

    def _before_run(self, total: Column) -> Column:
        if not self._last_run:
            return F.lit(0)
        stats_df = self._runs.groupBy(_PARTITION_ID).agg(
            total.alias("total"), F.count("*").alias("rows")
        )
        partition_stats = stats_df.collect()
        if any(stats.rows > _ROW_IN_PARTITION for stats in partition_stats):
            raise OverflowError("a sorted run has more rows than can be numbered")
        totals = {stats[_PARTITION_ID]: stats.total or 0 for stats in partition_stats}
        preceding_totals = (
            totals.get(partition_id, 0) for partition_id in range(self._last_run)
        )
        with localcontext(prec=MAX_PREC):
            offsets = ",".join(map(str, accumulate(preceding_totals, initial=0)))
        # Pass one string literal, which Spark constant-folds into an array for any partition count.
        offset_array = F.split(F.lit(offsets), ",").cast(
            f"array<{dict(stats_df.dtypes)['total']}>"
        )
        return F.get(offset_array, F.col(_PARTITION_ID))


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    scratch: Scratch,
    after: int = 0,
    *,
    costly: bool = False,
) -> DataFrame:
    """Add a column `name` of consecutive row numbers in sort order, starting at `after` + 1."""
    sorted_rows = SortedRows(df, order_by, scratch, costly=costly)
    return sorted_rows.with_columns({name: sorted_rows.row_number() + after})


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Return the number of partitions to sort into, or None if the input size is unknown.

    Uses one partition per `RUN_BYTES` of input, and enough to use all cores. By default, Spark
    coalesces partitions by compressed size, which would put a group of duplicates back into one
    task. Only input small enough to broadcast is ever sorted in a single partition.
    """
    input_bytes = estimate_input_bytes(df)
    if input_bytes is None:
        return None
    partitions_for_cores = min(
        input_bytes // MIN_PARTITION_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return max(
        input_bytes // RUN_BYTES + 1,
        partitions_for_cores,
        1 if fits_broadcast(df) else 2,
    )
