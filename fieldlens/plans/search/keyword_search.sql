-- The ten best notes per saved search by BM25.
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, note_id)::INT
        AS hit_rank,
    note_id, score
FROM keyword_scores
QUALIFY hit_rank <= 10
