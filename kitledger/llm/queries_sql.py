"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c USING (dimension)
    WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
