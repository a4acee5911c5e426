-- Tier 1 prescribers of the Nordics whose volume fell, each with three redacted notes.
SELECT p.hcp_id, '***' AS hcp_name, tier, territory_id, prior_qty, recent_qty, note_rank,
    n.note_id, n.note_date, redacted_text AS quote
FROM prescribers p
JOIN prescriber_trends USING (hcp_id)
LEFT JOIN ranked_notes n ON n.hcp_id = p.hcp_id AND note_rank <= 3
LEFT JOIN redacted_notes r ON r.note_id = n.note_id
WHERE tier = 'Tier 1' AND p.region = 'Nordics' AND trend = 'down'
