-- Notes that have text.
SELECT *, date_trunc('month', note_date)::DATE AS month
FROM field_notes
WHERE trim(note_text, ' ') <> ''
