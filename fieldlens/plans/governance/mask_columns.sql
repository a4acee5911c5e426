-- The master as each of the four roles sees it.
SELECT 'steward' AS viewer_role, hcp_id, hcp_full_name, email, specialty, territory_id
FROM hcp_master
UNION ALL
SELECT 'manager', hcp_id, '***',
    CASE WHEN email LIKE '%@%' THEN '***@' || string_split(email, '@')[-1] ELSE '***' END,
    specialty, territory_id
FROM hcp_master
UNION ALL
SELECT 'analyst', hcp_id, NULL, NULL, specialty, territory_id FROM hcp_master
UNION ALL
SELECT 'rep', hcp_id, '***', '***', specialty, territory_id FROM hcp_master
