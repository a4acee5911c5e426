-- The ten closest note vectors per saved search.
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(cosine, 6) DESC, note_id)::INT
        AS hit_rank,
    note_id, cosine
FROM cosine_scores
QUALIFY hit_rank <= 10
