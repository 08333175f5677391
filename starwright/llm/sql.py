"""DuckDB reference implementations of the queries that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 20
"""
