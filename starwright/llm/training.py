"""Bounded, deterministic training samples. Sampling is hash-based and independent of partitioning."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.llm.tasks import (
    Block,
    annotate_documents,
    map_blocks,
    get_texts,
    select_with_text,
)
from starwright.llm.text import (
    JoinedTexts,
    is_run_end,
    mix64,
    hash_pairs,
    positions_in_runs,
)
from starwright.storage.scratch import Scratch

NUM_MINHASHES = 3
MINHASH_SHINGLE_WORDS = 5


class LabelledSequences(NamedTuple):
    """Flattened sequences: features (one row each), label and sequence index for every position."""

    features: np.ndarray
    labels: np.ndarray
    owners: np.ndarray


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether CRC-32 of the `doc_id` string modulo `num_folds` is `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return `text` and boolean `label` for up to `max_docs` ids in `labels` (`doc_id`, `label`).

    Null ids, null labels and ids with conflicting labels are dropped. Exact and near duplicates,
    detected by a shared MinHash, are deduplicated within each label so that repeated texts are not
    counted as independent evidence about their words.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("boolean")).dropna()
    (num_ids,) = valid_labels.agg(F.approx_count_distinct("doc_id")).first()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        # Downsample first to keep the shuffle and the final sort proportional to the sample size.
        valid_labels.filter(sample_key * num_ids <= 2 * max_docs + 100)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    examples = select_with_text(docs, ["doc_id"]).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    minhash_df = annotate_documents(
        examples, _minhash_signatures, "sketch array<long>", ["text", "label"]
    )
    for i in range(NUM_MINHASHES):
        dedup_window = Window.partitionBy("label", F.col("sketch")[i]).orderBy(
            F.xxhash64("text")
        )
        minhash_df = minhash_df.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).filter("copy = 1")
    return Scratch(docs.sparkSession).stage(minhash_df.select("text", "label"))


def sample_sequences(
    examples: DataFrame,
    featurise: Callable[[Block], LabelledSequences],
    max_length: int,
    max_sequences: int,
) -> tuple[LabelledSequences, np.ndarray]:
    """Sample up to `max_sequences` sequences of up to `max_length` positions, in random order.

    The sample is stratified so that a rare label is still learned: half of the budget goes to
    sequences containing label 1 and half to the rest. Also returns each position's sample weight,
    which is the inverse of its sequence's sampling rate.
    """

    def get_sequence_classes(block: Block) -> Block:
        return _split_into_sequences(block, featurise(block), max_length).select(
            ["positive"]
        )

    class_counts = dict(
        map_blocks(examples, get_sequence_classes, "positive long")
        .groupBy("positive")
        .count()
        .collect()
    )
    class_weights = np.maximum(
        [2 * class_counts.get(label, 0) / max_sequences for label in (0, 1)], 1.0
    )

    def sample_block(block: Block) -> Block:
        sequences = _split_into_sequences(block, featurise(block), max_length)
        sample_keys = (
            sequences["lot"].to_numpy()
            * class_weights[sequences["positive"].to_numpy()]
        )
        return sequences.set_column(0, "lot", pa.array(sample_keys)).filter(
            sample_keys < 1
        )

    schema = "lot double, positive long, features array<long>, labels array<boolean>"
    sequences = (
        map_blocks(examples, sample_block, schema)
        .orderBy("lot", "labels")
        .limit(max_sequences)
        .toArrow()
    )
    labels = sequences["labels"].combine_chunks()
    sequence_indices = labels.value_parent_indices().to_numpy()
    flat_features = (
        sequences["features"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    features = (
        flat_features.reshape(len(sequence_indices), -1).T
        if len(sequence_indices)
        else np.empty((1, 0), np.uint64)
    )
    sample = LabelledSequences(
        features, labels.flatten().to_numpy(zero_copy_only=False), sequence_indices
    )
    return sample, class_weights[sequences["positive"].to_numpy()][sequence_indices]


def _split_into_sequences(
    block: Block, doc_sequences: LabelledSequences, max_length: int
) -> Block:
    """Return one row per sequence, with a sample key `lot` in [0, 1) hashed from text and offset."""
    positions = positions_in_runs(doc_sequences.owners)
    starts = np.flatnonzero(positions % max_length == 0)
    offsets = np.append(starts, len(positions))
    seeds = np.array(
        [xxh64_intdigest(text.encode()) for text in get_texts(block)], np.uint64
    )
    flat_features = doc_sequences.features.T.ravel().view(np.int64)
    return pa.record_batch(
        {
            "lot": (
                hash_pairs(seeds[doc_sequences.owners[starts]], positions[starts]) >> 11
            )
            / 2**53,
            "positive": np.logical_or.reduceat(doc_sequences.labels, starts).astype(
                np.int64
            ),
            "features": pa.ListArray.from_arrays(
                offsets * len(doc_sequences.features), flat_features
            ),
            "labels": pa.ListArray.from_arrays(offsets, doc_sequences.labels),
        }
    )


def _minhash_signatures(texts: list[str]) -> list:
    """Compute `NUM_MINHASHES` MinHash values over each text's word shingles."""
    joined = JoinedTexts(texts)
    starts, ends = joined.words()
    text_indices = joined.owners(starts)
    lookback = np.minimum(positions_in_runs(text_indices), MINHASH_SHINGLE_WORDS - 1)
    is_shingle_end = (lookback == MINHASH_SHINGLE_WORDS - 1) | is_run_end(text_indices)
    shingles = joined.hashes(
        starts[np.arange(len(starts)) - lookback][is_shingle_end], ends[is_shingle_end]
    )
    signatures = np.full((NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for seed, min_hashes in enumerate(signatures):
        np.minimum.at(
            min_hashes,
            text_indices[is_shingle_end],
            mix64(shingles + seed).view(np.int64),
        )
    return [signatures.T.tolist()]
