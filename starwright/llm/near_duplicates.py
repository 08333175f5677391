"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated and then
partitioned into overlapping shards for the search. A shard emits at most one edge per fingerprint,
regardless of cluster density, and the edges from all shards are merged into connected components.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.functions.text import quoted
from starwright.llm.tasks import Block, annotate_documents, carried, row_identity_key
from starwright.llm.vantage_trees import ShardTree
from starwright.operators.columns import unique_column_name
from starwright.operators.grouping import connected_components
from starwright.operators.joins import inner_join, lookup
from starwright.operators.sizing import shuffle_partitions
from starwright.storage.scratch import Scratch

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

# Target one shard per shuffle partition, clamped to these bounds on fingerprints per shard.
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2**12, 2**21
SAMPLES_PER_SHARD = 32
MAX_SAMPLE_SIZE = 2**20

_SIMHASH_BATCH_SIZE = 2**16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Each shingle is hashed as the
    XXH64 of its space-joined words, and duplicate shingles are counted each time. A text shorter
    than `shingle_words` is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _SIMHASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SIMHASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with its `fingerprint` and near-duplicate group.

    See `assign_fingerprint_groups` for the group columns. Null and blank texts have fingerprint 0
    and are grouped like any other text.
    """
    scratch = Scratch(docs.sparkSession)
    fingerprints = annotate_documents(
        docs,
        lambda texts: [[simhash(text, shingle_words) for text in texts]],
        "fingerprint long",
        carried(
            list(dict.fromkeys(["doc_id", *keep])),
            ["component_id", "group_size", "root"],
        ),
    )
    return assign_fingerprint_groups(scratch.stage(fingerprints), max_distance, scratch)


def assign_fingerprint_groups(
    df: DataFrame, max_distance: int, scratch: Scratch, shard_size: int | None = None
) -> DataFrame:
    """Add group columns to a materialised DataFrame that has `doc_id` and `fingerprint`.

    Rows are connected if their fingerprints are within Hamming distance `max_distance`, and each
    connected component is a group. `component_id` is the group's smallest id (null if all its ids
    are null) and `group_size` is its row count, including duplicates. `root` is its smallest
    fingerprint, which identifies the group even when ids are not unique. `shard_size` affects only
    the execution plan, not the result.
    """
    distinct_df, metrics = scratch.stage_measured(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        ),
        fingerprints=F.count("*"),
    )
    edges = _build_edges(
        distinct_df.select("fingerprint"),
        metrics["fingerprints"],
        max_distance,
        shard_size,
    )
    components = connected_components(edges, scratch).toDF("fingerprint", "root")
    with_roots = scratch.stage(
        lookup(distinct_df, components, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("group_size")
    )
    members = inner_join(
        with_roots.select("fingerprint", "root"), groups, "root", keys_like=with_roots
    )
    return inner_join(df, members, "fingerprint", keys_like=df)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    If several rows share that id, or a group has only null ids, a content hash breaks the tie.
    """
    key_col = unique_column_name("identity", docs)
    rank_col = unique_column_name("place", docs)
    keyed_df = docs.withColumn(key_col, row_identity_key())
    groups = find_near_duplicate_groups(
        keyed_df, shingle_words=shingle_words, max_distance=max_distance, keep=[key_col]
    )
    min_id_rows = groups.filter("doc_id <=> component_id")
    keys_to_keep = (
        min_id_rows.groupBy("root").agg(F.min(key_col).alias(key_col)).select(key_col)
    )
    # Duplicates are dropped within each task before the single shuffle shared by the window and
    # the join. Use an inner join because Spark would push a semi join below that step.
    non_text_cols = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(non_text_cols.cast("string"))
    )
    deduped_df = keyed_df.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return deduped_df.join(keys_to_keep, key_col).drop(key_col, rank_col)


def _build_edges(
    distinct_df: DataFrame, count: int, radius: int, shard_size: int | None
) -> DataFrame:
    """Return edges (`high`, `low`) giving the same components as all pairs within `radius`."""
    rows_per_partition = count // shuffle_partitions(distinct_df)
    shard_size = shard_size or min(
        max(rows_per_partition, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    sample = _sample_fingerprints(
        distinct_df,
        count,
        min(SAMPLES_PER_SHARD * count // shard_size, MAX_SAMPLE_SIZE),
    )
    tree = ShardTree(sample, radius, SAMPLES_PER_SHARD)

    def assign_shards(batches: Iterator[Block]) -> Iterator[Block]:
        for batch in batches:
            for shards, points in tree.route(batch[0].to_numpy().view(np.uint64)):
                yield pa.record_batch(
                    [shards, points.view(np.int64)], ["shard", "fingerprint"]
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[
            tree.first_reachable(shard["shard"][0].as_py(), points.view(np.uint64))
        ]
        return pa.table({"high": points[roots < points], "low": roots[roots < points]})

    sharded_df = distinct_df.mapInArrow(assign_shards, "shard long, fingerprint long")
    return sharded_df.groupBy("shard").applyInArrow(
        find_shard_edges, "high long, low long"
    )


def _sample_fingerprints(
    distinct_df: DataFrame, count: int, sample_size: int
) -> np.ndarray:
    """Sample at most `sample_size` fingerprints, or none if they all fit in a single shard."""
    if sample_size <= SAMPLES_PER_SHARD:
        return np.empty(0, np.uint64)
    sampled_df = distinct_df.sample(min(sample_size / count, 1.0), seed=0).limit(
        sample_size
    )
    return sampled_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
