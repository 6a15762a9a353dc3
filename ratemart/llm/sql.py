"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# Assumes that each dialogue fits in one part and that roles are single words.
ROTATED_DIALOGUES_SQL = """
WITH messages AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations
), headed AS (
    SELECT *, text || '<|im_end|>' AS body, '<|im_start|>' || CASE role
        WHEN participant THEN 'assistant' WHEN 'system' THEN 'system' ELSE 'user name=' || coalesce(role, 'unknown')
    END || chr(10) AS header
    FROM messages LEFT JOIN (
        SELECT DISTINCT conv_id, role AS participant FROM messages WHERE role <> 'system'
    ) USING (conv_id)
), placed AS (
    SELECT *, sum(length(header || body) + 1) OVER (
        PARTITION BY conv_id, participant ORDER BY turn NULLS LAST, role NULLS FIRST, text
    )::BIGINT - 1 AS body_end
    FROM headed
)
SELECT conv_id, 0::BIGINT AS part, participant, count(*)::INT AS n_turns,
    string_agg(header || body || chr(10), '' ORDER BY body_end) AS text,
    coalesce(
        list({'start': body_end - length(body), 'end': body_end} ORDER BY body_end) FILTER (role = participant), []
    ) AS loss_spans
FROM placed GROUP BY conv_id, participant
"""
