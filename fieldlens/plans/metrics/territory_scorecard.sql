-- Prescribers and volume of every territory that is listed or that a profile names.
SELECT territory_id, region, active_reps, addressable_patients, market_penetration,
    count(DISTINCT p.hcp_id) AS n_prescribers, count(DISTINCT a.hcp_id) AS n_active,
    coalesce(sum(quantity), 0)::BIGINT AS volume,
    CASE WHEN active_reps > 0 THEN volume / active_reps END AS volume_per_rep,
    CASE WHEN addressable_patients > 0 THEN 1000 * volume / addressable_patients END
        AS volume_per_1000
FROM territories
FULL JOIN profiles p USING (territory_id)
LEFT JOIN accepted a ON a.hcp_id = p.hcp_id
GROUP BY 1, 2, 3, 4, 5
