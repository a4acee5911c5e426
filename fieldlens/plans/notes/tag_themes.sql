-- The themes and actions of each note.
SELECT note_id, kind, concept, count(*)::INT AS n_matches, min(start) AS first_token
FROM note_matches
WHERE kind IN ('theme', 'action')
GROUP BY ALL
