"""Tests for the three-phase top-k inner product search against brute-force scoring."""

import random

import pytest
from pyspark.errors import PythonException

from starwright.llm import queries, sql
from starwright.llm.top_k import top_k_inner_products
from tests.support import assert_matches_sql, assert_rows, frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "largest, slices", [(1, 2), (60, 3), (10**5, 1), (3 * 10**8, 9)]
)
def test_top_k_matches_brute_force(spark, largest, slices):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(400)]
    rows = [(i - 200, vectors[i if i % 3 else 0]) for i in range(400)]
    queries_df = frame(spark, VECTORS_SCHEMA, rows[::4])
    candidates_df = frame(spark, VECTORS_SCHEMA, rows)
    result_df = top_k_inner_products(
        queries_df, candidates_df, 5, slices=slices, tile_components=500
    )
    assert_rows(result_df, brute_force_top_k(rows[::4], rows, 5))


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_rows(spark, k):
    valid_rows = [
        (1, [-3, -4]),
        (2, [3]),
        (2, [3]),
        (2, [0, 9]),
        (3, []),
        (4, [5, 1, 1]),
        (7, [2**40]),
    ]
    vectors_df = frame(
        spark, VECTORS_SCHEMA, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    conflicting_df = vectors_df.selectExpr(
        "*", "0 AS row", "0 AS id", "0 AS tile", "0 AS score"
    )
    assert_rows(
        top_k_inner_products(conflicting_df, conflicting_df, k),
        brute_force_top_k(valid_rows, valid_rows, k),
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = frame(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    for inputs in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert not top_k_inner_products(*inputs, 3).collect()


def test_raises_when_scores_could_overflow(spark):
    vectors_df = frame(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k_inner_products(vectors_df, vectors_df, 1).collect()


def test_nearest_vectors_match_reference_sql(spark, corpus_dir, tmp_path):
    invalid_vectors = [None, [None], [float("nan")], [float("-inf")]]
    schema = "vec_id long, embedding array<float>"
    invalid_df = frame(
        spark,
        schema,
        [(-20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)],
    )
    vectors_df = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").select(
        *invalid_df.columns
    )
    vectors_df.union(invalid_df).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert_matches_sql(result_df, sql.NEAREST_VECTORS_SQL, tmp_path)
