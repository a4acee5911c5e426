-- Monthly prescribing and notes by the region of the prescriber's territory.
SELECT region, month, count(prescription_id) AS n_prescriptions,
    coalesce(sum(quantity), 0)::BIGINT AS volume,
    coalesce(sum(copay_amount), 0)::DECIMAL(18, 2) AS copay_total,
    count(DISTINCT hcp_id) FILTER (prescription_id IS NOT NULL) AS n_prescribers,
    count(note_id) AS n_notes
FROM (
    SELECT hcp_id, month, prescription_id, quantity, copay_amount FROM accepted
    UNION ALL BY NAME
    SELECT hcp_id, month, note_id FROM usable_notes
)
JOIN prescribers USING (hcp_id)
GROUP BY region, month
