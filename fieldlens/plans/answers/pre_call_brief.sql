-- One masked brief per prescriber.
SELECT p.hcp_id, '***' AS hcp_name, tier, territory_id, market_penetration, prior_qty, recent_qty,
    trend, (SELECT count(*) FROM ranked_notes WHERE hcp_id = p.hcp_id) AS n_notes, n.note_id,
    redacted_text AS quote
FROM prescribers p
JOIN prescriber_trends USING (hcp_id)
LEFT JOIN ranked_notes n ON n.hcp_id = p.hcp_id AND note_rank = 1
LEFT JOIN redacted_notes r ON r.note_id = n.note_id
