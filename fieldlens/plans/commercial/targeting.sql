-- Targeting rows with canonical labels.
SELECT t.hcp_id, p.canonical AS priority, a.canonical AS targeting_tier, digital_engagement_score
FROM hcp_targeting t
LEFT JOIN label_aliases p ON p.kind = 'priority' AND p.spelling = lower(trim(t.priority, ' '))
LEFT JOIN label_aliases a ON a.kind = 'tier' AND a.spelling = lower(trim(t.hcp_tier, ' '))
