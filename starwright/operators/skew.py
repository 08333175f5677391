"""Detect hot keys in joins and aggregations, and spread their rows across tasks to reduce skew."""

import math
from collections import defaultdict
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from starwright.functions.text import quoted
from starwright.operators.sizing import (
    repartition_for_grouping,
    estimate_input_bytes,
    exceeds_grouping_limit,
    shuffle_partitions,
)

SALT = "_salt"

SAMPLE_BYTES = 16 * 2**20
SAMPLE_BYTES_PER_PARTITION = 2**18
MAX_SAMPLE_SHARE = 0.05

# A key with fewer sampled rows may look frequent by chance, and is too small to cause skew.
MIN_SAMPLED_ROWS = 100

# Identifying columns come first in a table. Hashing every column would prevent column pruning.
SALT_COLUMNS = 3


def find_hot_keys(df: DataFrame, key: str) -> dict[Hashable, int]:
    """Map each key that would fill more than one shuffle partition to its salt bucket count.

    There are fewer hot keys than partitions. They are estimated from a sample of the key column;
    a wrong estimate affects performance but never correctness.
    """
    num_partitions = shuffle_partitions(df)
    input_bytes = estimate_input_bytes(df)
    sample_bytes = max(SAMPLE_BYTES, num_partitions * SAMPLE_BYTES_PER_PARTITION)
    key_counts = (
        df.select(F.col(quoted(key)).alias("value"))
        .sample(
            (
                min(MAX_SAMPLE_SHARE, sample_bytes / input_bytes)
                if input_bytes
                else MAX_SAMPLE_SHARE
            ),
            seed=0,
        )
        .rollup("value")
        .agg(F.grouping("value").alias("is_total"), F.count("*").alias("rows"))
        .filter(F.col("rows") > MIN_SAMPLED_ROWS)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(1 + num_partitions)
    )
    if not key_counts:
        return {}
    rows_per_partition = key_counts[0].rows / num_partitions
    hot_key_counts = (row for row in key_counts[1:] if row.rows > rows_per_partition)
    # Salt buckets are hash-partitioned, so keep them small enough for a few to share a partition.
    return {
        row.value: 2 ** math.ceil(math.log2(3 * row.rows / rows_per_partition))
        for row in hot_key_counts
    }


def deduplicate_by_key(df: DataFrame, key: str, *, keys_like: DataFrame) -> DataFrame:
    """Keep one arbitrary row per key. Intended for tables in which most keys are unique.

    Hot keys are deduplicated map-side first, so no single task receives all of their rows.
    For `keys_like`, see `joins`.
    """
    if exceeds_grouping_limit(df) and (bucket_counts := find_hot_keys(keys_like, key)):
        is_hot = _salt_bucket_count(F.col(quoted(key)), bucket_counts) > 1
        df = df.filter(~is_hot).union(df.filter(is_hot).dropDuplicates([key]))
    return repartition_for_grouping(df, key).dropDuplicates([key])


def salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    bucket_counts: dict[Hashable, int],
    salt_col: str = SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides of a join, for use as an additional join key.

    For a hot key, each left row gets one salt value and each right row is replicated for all of
    them. The salt is a hash of a row's leading columns and its input partition ID. This spreads
    both the rows within a partition and identical rows across partitions and, unlike a random
    salt, is deterministic when a task is retried.
    """
    num_buckets = _salt_bucket_count(F.col(quoted(key)), bucket_counts)
    hashable_cols = [
        quoted(field.name)
        for field in left.schema
        if field.name != key
        and isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols[:SALT_COLUMNS])
    return (
        left.withColumn(salt_col, F.pmod(row_hash, num_buckets)),
        right.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _salt_bucket_count(key: Column, bucket_counts: dict[Hashable, int]) -> Column:
    """Return an expression for the salt bucket count of each row's key, defaulting to 1.

    Counts are powers of two, so a few `isin` checks cover any number of keys.
    """
    keys_by_count = defaultdict(list)
    for value, num_buckets in bucket_counts.items():
        if value is not None:
            keys_by_count[num_buckets].append(value)
    count_expr = F.when(key.isNull(), bucket_counts.get(None, 1))
    for num_buckets, values in keys_by_count.items():
        count_expr = count_expr.when(key.isin(values), num_buckets)
    return count_expr.otherwise(1)
