-- Each prescriber's usable notes to date, numbered from the newest.
SELECT *,
    row_number() OVER (PARTITION BY hcp_id ORDER BY note_date DESC, note_id DESC)::INT AS note_rank
FROM usable_notes
WHERE hcp_id IS NOT NULL AND note_date <= DATE '2026-06-30'
