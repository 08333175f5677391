"""Broadcast and partitioning decisions based on input size. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

TASK_BYTES = 128 * 2**20

# Rows take about forty times their stored size in the hash tables of an aggregation.
GROUP_BYTES = 8 * 2**20

# The size Spark reports for a source without size statistics.
UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(frame: DataFrame) -> int | None:
    """Return the total stored size of a DataFrame's inputs, or None if it is unknown."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return input_bytes if input_bytes < UNKNOWN_SIZE else None


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    input_bytes = estimate_input_bytes(frame)
    return input_bytes is not None and input_bytes <= _broadcast_threshold(frame)


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether Spark would broadcast a DataFrame, such as a few columns of a large table."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(frame)


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exceeds_grouping_limit(frame: DataFrame) -> bool:
    """Return whether a DataFrame's input is known to be too large to aggregate in one task."""
    return (estimate_input_bytes(frame) or 0) > GROUP_BYTES


def repartition_for_grouping(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a high-cardinality aggregation that barely reduces row count.

    Otherwise Spark would hold each input split in a hash table, then size the post-shuffle tasks by
    compressed bytes. Scaling the partition count with the input keeps per-task memory bounded.
    """
    if not exceeds_grouping_limit(frame):
        return frame
    num_partitions = max(
        estimate_input_bytes(frame) // GROUP_BYTES + 1, shuffle_partitions(frame)
    )
    return frame.repartition(num_partitions, *keys)


def target_parallelism(frame: DataFrame) -> int:
    """Return a partition count that uses every core and grows for large inputs.

    Spark coalesces small shuffle partitions. A step that is far more compute-intensive than its
    input size suggests should request this many partitions instead.
    """
    input_bytes = estimate_input_bytes(frame)
    partitions_for_size = (
        UNKNOWN_SIZE if input_bytes is None else input_bytes
    ) // TASK_BYTES + 1
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(partitions_for_size, shuffle_partitions(frame)))


def _broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
