-- One row per token of each note's stored text, numbered from 1.
SELECT note_id, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
FROM (SELECT note_id, regexp_extract_all(note_text, '[\p{L}\p{Nd}]+') AS words FROM field_notes)
