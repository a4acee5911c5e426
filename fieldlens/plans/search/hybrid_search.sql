-- The first fifty keyword and vector hits of each saved search, fused by reciprocal rank.
WITH by_words AS (
    SELECT search_id, note_id, row_number() OVER (
        PARTITION BY search_id ORDER BY round(score, 6) DESC, note_id
    )::INT AS keyword_rank
    FROM keyword_scores
    QUALIFY keyword_rank <= 50
), by_meaning AS (
    SELECT search_id, note_id, row_number() OVER (
        PARTITION BY search_id ORDER BY round(cosine, 6) DESC, note_id
    )::INT AS vector_rank
    FROM cosine_scores
    QUALIFY vector_rank <= 50
), fused AS (
    SELECT *,
        coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fused_score
    FROM by_words
    FULL JOIN by_meaning USING (search_id, note_id)
)
SELECT search_id, row_number() OVER (
        PARTITION BY search_id ORDER BY round(fused_score, 6) DESC, note_id
    )::INT AS hit_rank,
    note_id, keyword_rank, vector_rank, fused_score
FROM fused
QUALIFY hit_rank <= 10
