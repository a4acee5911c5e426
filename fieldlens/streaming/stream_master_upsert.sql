-- The curated master as a full rebuild after all changes.
SELECT hcp_id, specialty, territory_id, c.canonical AS country,
    coalesce(targeting_tier, a.canonical) AS tier, last_change_id
FROM changed_master m
LEFT JOIN targeting USING (hcp_id)
LEFT JOIN label_aliases c ON c.kind = 'country' AND c.spelling = lower(trim(m.country, ' '))
LEFT JOIN label_aliases a ON a.kind = 'tier' AND a.spelling = lower(trim(m.hcp_tier, ' '))
