-- Each prescriber's newest valid change.
SELECT *
FROM hcp_changes
WHERE hcp_id IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY changed_at DESC, change_id DESC) = 1
