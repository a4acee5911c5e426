-- The three newest usable notes on each prescriber.
SELECT hcp_id, note_rank, note_id, doc_type, note_date,
    (DATE '2026-06-30' - note_date)::INT AS age_days
FROM ranked_notes
WHERE note_rank <= 3
