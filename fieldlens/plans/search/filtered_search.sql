-- The ten best notes by BM25 among those that pass each search's filters.
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, note_id)::INT
        AS hit_rank,
    note_id, score
FROM keyword_scores
JOIN saved_searches s USING (search_id)
JOIN field_notes n USING (note_id)
WHERE (s.hcp_id IS NULL OR s.hcp_id = n.hcp_id)
    AND (s.doc_type IS NULL OR s.doc_type = n.doc_type)
    AND (s.region IS NULL OR s.region = n.region)
    AND note_date BETWEEN coalesce(date_from, note_date) AND coalesce(date_to, note_date)
QUALIFY hit_rank <= 10
