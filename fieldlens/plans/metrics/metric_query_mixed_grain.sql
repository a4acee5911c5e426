-- Territory, prescriber and prescription measures per region, each from its own rows.
SELECT region, coalesce(sum(active_reps), 0)::BIGINT AS active_reps,
    coalesce(sum(patients), 0)::BIGINT AS addressable_patients,
    sum(market_penetration::DOUBLE * patients) FILTER (patients > 0)
        / sum(patients) FILTER (patients > 0 AND market_penetration IS NOT NULL) AS penetration,
    count(hcp_id) AS n_prescribers,
    avg(score) FILTER (score BETWEEN 0 AND 100) AS avg_engagement,
    coalesce(sum(quantity), 0)::BIGINT AS volume
FROM (
    SELECT region, active_reps, addressable_patients AS patients, market_penetration
    FROM territories
    UNION ALL BY NAME
    SELECT region, hcp_id, digital_engagement_score AS score FROM prescribers
    UNION ALL BY NAME
    SELECT region, quantity FROM accepted JOIN prescribers USING (hcp_id)
)
GROUP BY region
