-- Each of the ten keyword hits with its sentence that shares most tokens with the search.
WITH hits AS (
    SELECT search_id, note_id, row_number() OVER (
        PARTITION BY search_id ORDER BY round(score, 6) DESC, note_id
    )::INT AS hit_rank
    FROM keyword_scores
    QUALIFY hit_rank <= 10
)
SELECT search_id, hit_rank, note_id, start_offset, sentence AS quote,
    len(list_intersect(
        words, [lower(t) FOR t IN regexp_extract_all(query_text, '[\p{L}\p{Nd}]+')]
    ))::INT AS overlap
FROM hits
JOIN saved_searches USING (search_id)
JOIN note_sentences USING (note_id)
QUALIFY row_number() OVER (PARTITION BY search_id, hit_rank ORDER BY overlap DESC, start_offset) = 1
