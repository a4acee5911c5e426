-- The statistics of every term of the redacted notes, computed at once.
SELECT term, df, sum(tf)::BIGINT AS total_tf, max(note_date) AS last_note_date
FROM note_postings
JOIN field_notes USING (note_id)
GROUP BY term, df
