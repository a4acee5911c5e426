-- Each orphan prescription and whether the changes release it.
SELECT prescription_id, r.hcp_id, quantity, change_id,
    CASE WHEN change_id IS NULL THEN 'still_unknown' WHEN quantity > 0 THEN 'released'
        ELSE 'bad_quantity' END AS outcome
FROM checked_prescriptions r
LEFT JOIN winning_changes c ON c.hcp_id = r.hcp_id AND change_type = 'upsert'
WHERE unknown_hcp
