-- The profiles after all changes.
SELECT *, NULL::BIGINT AS last_change_id
FROM profiles
WHERE hcp_id NOT IN (SELECT hcp_id FROM winning_changes)
UNION ALL
SELECT hcp_id, hcp_full_name, email, specialty, country, territory_id, hcp_tier, onboarded_date,
    change_id
FROM winning_changes
WHERE change_type = 'upsert'
