-- Each version of a profile with the prescriptions dated inside it.
WITH events AS (
    SELECT hcp_id, NULL AS change_id, NULL AS valid_from, 'upsert' AS change_type, territory_id,
        hcp_tier
    FROM profiles
    UNION ALL
    SELECT hcp_id, change_id, changed_at, change_type, territory_id, hcp_tier
    FROM hcp_changes
    WHERE hcp_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY hcp_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT *, (count(*) FILTER (change_type = 'upsert') OVER in_time)::INT AS version_no,
        lead(valid_from) OVER in_time AS valid_to
    FROM events
    WINDOW in_time AS (PARTITION BY hcp_id ORDER BY valid_from NULLS FIRST)
    QUALIFY change_type = 'upsert'
)
SELECT v.hcp_id, version_no, change_id, valid_from, valid_to, territory_id, canonical AS tier,
    count(quantity) AS n_prescriptions, coalesce(sum(quantity), 0)::BIGINT AS volume
FROM versions v
LEFT JOIN label_aliases ON kind = 'tier' AND spelling = lower(trim(hcp_tier, ' '))
LEFT JOIN prescriptions p ON p.hcp_id = v.hcp_id AND quantity > 0
    AND prescription_date >= coalesce(valid_from, '-infinity')
    AND prescription_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
