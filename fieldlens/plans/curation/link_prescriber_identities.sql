-- Each id with the least id that a chain of shared addresses leads to.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT hcp_id, CASE WHEN email LIKE '%@%' THEN lower(trim(email, ' ')) END AS address
    FROM (SELECT hcp_id, email FROM hcp_master UNION ALL SELECT hcp_id, email FROM hcp_changes)
    WHERE hcp_id IS NOT NULL
), reachable (hcp_id, other) AS (
    SELECT hcp_id, hcp_id FROM sightings
    UNION
    SELECT r.hcp_id, b.hcp_id
    FROM reachable r
    JOIN sightings a ON a.hcp_id = r.other
    JOIN sightings b ON b.address = a.address
)
SELECT hcp_id, min(other) AS person_id, count(*) AS n_ids FROM reachable GROUP BY hcp_id
