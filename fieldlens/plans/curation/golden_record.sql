-- One record per prescriber in either source, with targeting's tier before the master's.
SELECT hcp_id, p.hcp_id IS NOT NULL AS in_master, t.hcp_id IS NOT NULL AS in_targeting,
    specialty, territory_id, country, t.priority, t.digital_engagement_score, master_tier,
    t.targeting_tier, coalesce(t.targeting_tier, master_tier) AS tier,
    CASE WHEN t.targeting_tier IS NOT NULL THEN 'targeting'
        WHEN master_tier IS NOT NULL THEN 'master' END AS tier_source,
    coalesce(t.targeting_tier <> master_tier, false) AS tier_conflict
FROM prescribers p
FULL JOIN targeting t USING (hcp_id)
