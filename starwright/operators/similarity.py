"""Fuzzy joins on edit distance that avoid comparing all pairs within a large block.

Each string is split into segments. `k` edits change at most `k` of them, and the rest appear in the
matching string, shifted by a small bounded offset. Both sides therefore hash what remains after
masking each combination of `k` segments, and only strings that share a hash are compared. There are
no false negatives. The approach follows Li et al., "Pass-Join" (2011), with more segments so that
common suffixes such as ' Street' do not make every pair a candidate.
"""

import json
from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import inner_join
from starwright.operators.sizing import target_parallelism

# A block with at most this many distinct strings on either side is cheaper to compare pairwise.
SMALL_BLOCK_THRESHOLD = 32

# The number of segments that must match exactly.
INTACT_SEGMENTS = 4


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Join rows with equal `block_cols` whose `text_col` values differ by at most `max_edits`.

    An edit inserts, deletes or replaces one code point. Nulls never match. The result has the
    columns of both sides, the strings as `<text_col>_x` and `<text_col>_y`, and `edit_distance`.
    """
    left_texts_df, right_texts_df = (
        df.select(*block_cols, text_col).dropna().distinct() for df in (left, right)
    )
    blocks_df = (
        left_texts_df.groupBy(*block_cols)
        .agg(F.count("*").alias("_left"))
        .join(
            right_texts_df.groupBy(*block_cols).agg(F.count("*").alias("_right")),
            list(block_cols),
        )
        .select(
            *block_cols,
            (F.least("_left", "_right") > small_block_threshold).alias("_large"),
        )
    )

    all_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    valid_deltas = [
        deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_edits
    ]
    index_df = _explode_signatures(
        inner_join(left_texts_df, blocks_df, block_cols), text_col, [(0,) * max_edits]
    )
    probe_df = _explode_signatures(
        inner_join(right_texts_df, blocks_df, block_cols), text_col, valid_deltas
    )

    left_text_col = f"{text_col}_x"
    right_text_col = f"{text_col}_y"
    distance = F.levenshtein(left_text_col, right_text_col, max_edits)
    matches_df = (
        inner_join(index_df, probe_df, [*block_cols, "_signature"])
        .select(
            *block_cols, left_text_col, right_text_col, distance.alias("edit_distance")
        )
        .filter("edit_distance >= 0")
        .distinct()
    )
    left_matches_df = inner_join(
        left.withColumnRenamed(text_col, left_text_col),
        matches_df,
        [*block_cols, left_text_col],
    )
    return inner_join(
        left_matches_df,
        right.withColumnRenamed(text_col, right_text_col),
        [*block_cols, right_text_col],
    )


def _explode_signatures(
    df: DataFrame, text_col: str, length_deltas: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Explode strings in large blocks to one row per `_signature`; other strings keep one row.

    Each entry of `length_deltas` gives how much longer each masked segment is in this string than
    in its candidate match. Segment boundaries are always those of the candidate match.
    """
    num_masked = len(length_deltas[0])
    num_segments = num_masked + INTACT_SEGMENTS
    masks_json = json.dumps(
        [
            {
                "hidden": [-1, *masked_indices, num_segments],
                "shift": list(accumulate(deltas, initial=0)),
            }
            for masked_indices in combinations(range(num_segments), num_masked)
            for deltas in length_deltas
        ]
    )
    mask_array = F.from_json(
        F.lit(masks_json), "array<struct<hidden array<int>, shift array<int>>>"
    )

    length = f"bigint(length({text_col}) - _mask.shift[{num_masked}])"
    substrings = []
    for i in range(num_masked + 1):
        start = f"(_mask.hidden[{i}] + 1) * {length} DIV {num_segments}"
        end = f"_mask.hidden[{i + 1}] * {length} DIV {num_segments}"
        substrings.append(
            f"substr({text_col}, 1 + {start} + _mask.shift[{i}], {end} - {start})"
        )
    signature = (
        f"IF(_large, xxhash64({length}, _mask.hidden, {', '.join(substrings)}), 0)"
    )
    return (
        df.repartition(target_parallelism(df), *df.columns)
        .withColumn("_mask", F.explode_outer(F.when(F.col("_large"), mask_array)))
        .withColumn("_signature", F.expr(signature))
        .drop("_mask", "_large")
    )
