"""Reference DuckDB SQL that tests use to compute the expected results of corpus queries."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_inner_product(asked.vector, offered.vector)::BIGINT AS score
    FROM usable asked JOIN usable offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
