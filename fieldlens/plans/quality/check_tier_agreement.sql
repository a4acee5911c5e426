-- Prescribers and volume per pair of master and targeting tier.
SELECT master_tier, targeting_tier, count(DISTINCT hcp_id) AS n_prescribers,
    count(DISTINCT hcp_id) / (SELECT count(*) FROM prescribers WHERE in_targeting) AS share,
    coalesce(sum(quantity), 0)::BIGINT AS volume,
    coalesce(master_tier <> targeting_tier, false) AS conflict
FROM prescribers
LEFT JOIN accepted USING (hcp_id)
WHERE in_targeting
GROUP BY master_tier, targeting_tier
