"""Exact top-k inner products using the three-phase uniform threshold method (Cao and Wang, 2004).

The dimensions are split into m slices, so each score is the sum of m partial scores.

1. Each shard selects its top rows per slice. The k-th best score among all selected rows is a safe
   cutoff: it is a lower bound on the true k-th score.
2. The cutoff is sent to every shard. A row that reaches it scores at least cutoff / m on some
   slice, so only entries meeting this uniform threshold are gathered. They give an upper bound on
   each row's score.
3. For rows whose upper bound reaches the cutoff, the missing partial scores are computed exactly.

Each task pairs a block of queries with a shard of candidates and is bounded in size. A shard holds
all slices of its rows, so partial scores stay local to the task, and at most k rows per query and
shard are shuffled. Neither vectors nor cutoffs are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starwright.llm.text import positions_in_runs
from starwright.session import run_steps_concurrently
from starwright.storage.scratch import Scratch

NUM_SLICES = 2

# Per-task memory budget: vector components per side, and partial scores held at a time.
TILE_COMPONENTS = 2**21
SCORE_BATCH_SIZE = 2**20
MIN_SHARD_ROWS = 2048
MAX_TASKS = 2**16

SCORED_PAIRS_SCHEMA = "query_row long, query_id long, vec_id long, score long"

# Limit on score magnitude, which leaves headroom to add bounds without overflowing int64.
SCORE_LIMIT = 2**61


class _ScoredPairs(NamedTuple):
    """Scored query-candidate pairs, identified by their indices within a tile."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class _Tile:
    """One block of queries paired with one shard of candidates."""

    def __init__(
        self, queries: pa.Table, shard: pa.Table, width: int, slices: int, k: int
    ) -> None:
        self._queries, self._k = queries, k
        self._query_ids = queries["id"].to_numpy()
        self._vec_ids = shard["id"].to_numpy()
        left = _to_matrix(queries["vector"], width)
        right = _to_matrix(shard["vector"], width)
        score_bound = math.prod(
            np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
        )
        if score_bound >= SCORE_LIMIT:
            self._require_scores_to_fit(
                np.abs(left, dtype=float), np.abs(right, dtype=float)
            )
        # Floating-point products are much faster, and exact as long as all sums are small integers.
        exact_dtype = (
            np.float32
            if score_bound < 2**23
            else np.float64 if score_bound < 2**52 else np.int64
        )
        matrix_slices = (
            np.array_split(matrix.astype(exact_dtype), slices, axis=1)
            for matrix in (left, right)
        )
        self._slices = list(zip(*matrix_slices))

    def listed(self) -> Iterator[pa.Table]:
        """Run phase 1. Select k + 1 rows per slice, since one of them may be the query itself."""
        num_top_rows = min(self._k + 1, len(self._vec_ids))
        for chunk in self._chunks():
            is_selected = np.zeros((len(chunk), len(self._vec_ids)), bool)
            for left, right in self._slices:
                top_rows = np.argpartition(
                    left[chunk] @ right.T, -num_top_rows, axis=1
                )[:, -num_top_rows:]
                np.put_along_axis(is_selected, top_rows, True, axis=1)
            chunk_positions, rows = np.nonzero(is_selected)
            is_missing = np.ones((len(self._slices), len(rows)), bool)
            yield self._best(
                self._resolved(
                    _ScoredPairs(chunk[chunk_positions], rows, 0 * rows), is_missing
                )
            )

    def above_cutoff(self) -> Iterator[pa.Table]:
        """Run phases 2 and 3. No rows are pruned for a query without a cutoff."""
        cutoffs = self._queries["cutoff"].fill_null(-SCORE_LIMIT).to_numpy()
        cutoff_ids = self._queries["cutoff_id"].fill_null(0).to_numpy()
        thresholds = -(-cutoffs // len(self._slices))

        def meets_cutoff(pairs: _ScoredPairs, scores: np.ndarray) -> np.ndarray:
            loses_tie = self._vec_ids[pairs.rows] > cutoff_ids[pairs.queries]
            return scores - loses_tie >= cutoffs[pairs.queries]

        for chunk in self._chunks():
            pairs, is_missing = self._collected(chunk, thresholds)
            upper_bounds = pairs.scores + is_missing.sum(axis=0) * (
                thresholds[pairs.queries] - 1
            )
            may_qualify = meets_cutoff(pairs, upper_bounds)
            pairs = self._resolved(
                _select_pairs(pairs, may_qualify), is_missing[:, may_qualify]
            )
            yield self._best(_select_pairs(pairs, meets_cutoff(pairs, pairs.scores)))

    def _require_scores_to_fit(self, left: np.ndarray, right: np.ndarray) -> None:
        """Raise if a score could overflow. Self-matches are exempt, since they are never ranked."""
        for chunk in self._chunks():
            is_not_self = self._query_ids[chunk, None] != self._vec_ids
            if (left[chunk] @ right.T >= SCORE_LIMIT)[is_not_self].any():
                raise OverflowError(
                    "inner products of these vectors may not fit in 64 bits"
                )

    def _chunks(self) -> list[np.ndarray]:
        num_queries = len(self._query_ids)
        chunk_size = SCORE_BATCH_SIZE // len(self._vec_ids) + 1
        return np.split(
            np.arange(num_queries), range(chunk_size, num_queries, chunk_size)
        )

    def _collected(
        self, chunk: np.ndarray, thresholds: np.ndarray
    ) -> tuple[_ScoredPairs, np.ndarray]:
        """Return sums of the partial scores that meet the threshold, and a mask of the other slices."""
        slice_hits = []
        for left, right in self._slices:
            partial_scores = left[chunk] @ right.T
            flat_indices = np.flatnonzero(
                partial_scores >= thresholds[chunk, None].astype(partial_scores.dtype)
            )
            slice_hits.append(
                (flat_indices, partial_scores.ravel()[flat_indices].astype(np.int64))
            )
        pair_indices = np.unique(
            np.concatenate([flat_indices for flat_indices, _ in slice_hits])
        )
        sums = np.zeros(len(pair_indices), np.int64)
        is_missing = np.ones((len(slice_hits), len(pair_indices)), bool)
        for slice_missing, (flat_indices, scores) in zip(is_missing, slice_hits):
            positions = np.searchsorted(pair_indices, flat_indices)
            sums[positions] += scores
            slice_missing[positions] = False
        positions, rows = np.divmod(pair_indices, len(self._vec_ids))
        return _ScoredPairs(chunk[positions], rows, sums), is_missing

    def _resolved(self, pairs: _ScoredPairs, is_missing: np.ndarray) -> _ScoredPairs:
        """Compute the missing partial scores and add them to each pair's score."""
        scores = pairs.scores.copy()
        for (left, right), slice_missing in zip(self._slices, is_missing):
            missing_indices = np.flatnonzero(slice_missing)
            for batch in np.array_split(
                missing_indices,
                len(missing_indices) * left.shape[1] // SCORE_BATCH_SIZE + 1,
            ):
                operands = left[pairs.queries[batch]], right[pairs.rows[batch]]
                scores[batch] += np.einsum("ij,ij->i", *operands).astype(np.int64)
        return pairs._replace(scores=scores)

    def _best(self, pairs: _ScoredPairs) -> pa.Table:
        """Return the top k pairs for each query, excluding self-matches."""
        pairs = _select_pairs(
            pairs, self._query_ids[pairs.queries] != self._vec_ids[pairs.rows]
        )
        order = np.lexsort((self._vec_ids[pairs.rows], -pairs.scores, pairs.queries))
        top_pairs = _select_pairs(
            pairs, order[positions_in_runs(pairs.queries[order]) < self._k]
        )
        return pa.table(
            {
                "query_row": self._queries["row"].take(top_pairs.queries),
                "query_id": self._query_ids[top_pairs.queries],
                "vec_id": self._vec_ids[top_pairs.rows],
                "score": top_pairs.scores,
            }
        )


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(`scale` * x). Return null if any is null or not finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    slices: int = NUM_SLICES,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top k candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Candidates with the same id as the query
    are excluded, ties go to the smaller id, and a query with fewer than k candidates gets them all.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. Duplicate
    rows are treated as separate queries and candidates. Vectors large enough to overflow a score
    raise an error. `slices` and `tile_components` affect only the execution plan, never the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    scratch = Scratch(spark)
    (queries, query_stats), (candidates, candidate_stats) = run_steps_concurrently(
        spark,
        lambda: _assign_row_ids(queries, scratch),
        lambda: _assign_row_ids(candidates, scratch),
    )
    width = max(query_stats["width"], candidate_stats["width"], 1)
    num_blocks = query_stats["rows"] * width // tile_components + 1
    min_shards = min(
        spark.sparkContext.defaultParallelism, candidate_stats["rows"] // MIN_SHARD_ROWS
    )
    num_shards = max(candidate_stats["rows"] * width // tile_components + 1, min_shards)
    num_tiles = num_blocks * num_shards
    block_first_tile = F.pmod(F.hash("row"), F.lit(num_blocks)) * num_shards
    shard_first_tile = F.pmod(F.hash("row"), F.lit(num_shards))
    candidates_by_tile = _partition_by_tile(
        candidates,
        F.sequence(shard_first_tile, F.lit(num_tiles - 1), F.lit(num_shards)),
        num_tiles,
    )

    def rank_candidates(
        query_df: DataFrame, phase: Callable[[_Tile], Iterator[pa.Table]]
    ) -> DataFrame:
        def score_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (len(block) and len(shard)):
                return pa.table({})
            return pa.concat_tables(phase(_Tile(block, shard, width, slices, k)))

        queries_by_tile = _partition_by_tile(
            query_df,
            F.sequence(block_first_tile, block_first_tile + num_shards - 1),
            num_tiles,
        )
        scored_df = queries_by_tile.cogroup(candidates_by_tile).applyInArrow(
            score_tile, SCORED_PAIRS_SCHEMA
        )
        rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        return scored_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    kth_best_df = rank_candidates(queries, _Tile.listed).filter(F.col("rank") == k)
    cutoffs_df = kth_best_df.selectExpr(
        "query_row AS row", "score AS cutoff", "vec_id AS cutoff_id"
    )
    queries_with_cutoffs = scratch.stage(queries.join(cutoffs_df, "row", "left"))
    return rank_candidates(queries_with_cutoffs, _Tile.above_cutoff).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_row_ids(vectors: DataFrame, scratch: Scratch) -> tuple[DataFrame, dict]:
    """Assign unique ids to the valid rows and materialise them so that the ids are stable."""
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("id"),
        F.col("vector").cast("array<long>"),
    )
    width = F.zeroifnull(F.max(F.size("vector")))
    return scratch.stage_measured(valid_df, rows=F.count("*"), width=width)


def _partition_by_tile(df: DataFrame, tile_ids: Column, num_tiles: int) -> GroupedData:
    """Use one partition per tile. Tiles are compute-heavy, so hash collisions would cause skew."""
    exploded_df = df.withColumn("tile", F.explode(tile_ids))
    return exploded_df.repartitionById(min(num_tiles, MAX_TASKS), "tile").groupBy(
        "tile"
    )


def _select_pairs(pairs: _ScoredPairs, indexer: np.ndarray) -> _ScoredPairs:
    return _ScoredPairs(*(column[indexer] for column in pairs))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), width), np.int64)
    has_value = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix
