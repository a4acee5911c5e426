-- Recent volume and recent contact by priority and engagement band.
SELECT priority,
    CASE WHEN digital_engagement_score BETWEEN 0 AND 33 THEN 'low'
        WHEN digital_engagement_score BETWEEN 34 AND 66 THEN 'medium'
        WHEN digital_engagement_score BETWEEN 67 AND 100 THEN 'high' ELSE 'unknown' END AS band,
    count(*) AS n_prescribers, sum(units)::BIGINT AS recent_qty,
    count(*) FILTER (contacts = 0) AS n_uncontacted,
    coalesce(sum(units) FILTER (contacts = 0), 0)::BIGINT AS uncontacted_qty
FROM (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0) FROM prescriptions
        WHERE hcp_id = t.hcp_id AND quantity > 0
            AND DATE '2026-06-30' - prescription_date BETWEEN 0 AND 89
    ) AS units, (
        SELECT count(*) FROM field_notes
        WHERE hcp_id = t.hcp_id AND DATE '2026-06-30' - note_date BETWEEN 0 AND 89
    ) AS contacts
    FROM targeting t
)
GROUP BY ALL
