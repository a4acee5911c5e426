-- Profiles with canonical labels, their targeting and their territory.
SELECT p.hcp_id, hcp_full_name, email, specialty, c.canonical AS country, p.territory_id,
    onboarded_date, a.canonical AS master_tier, targeting_tier,
    coalesce(targeting_tier, a.canonical) AS tier, priority, digital_engagement_score,
    t.hcp_id IS NOT NULL AS in_targeting, region, market_penetration
FROM profiles p
LEFT JOIN label_aliases c ON c.kind = 'country' AND c.spelling = lower(trim(p.country, ' '))
LEFT JOIN label_aliases a ON a.kind = 'tier' AND a.spelling = lower(trim(p.hcp_tier, ' '))
LEFT JOIN targeting t ON t.hcp_id = p.hcp_id
LEFT JOIN territories r ON r.territory_id = p.territory_id
