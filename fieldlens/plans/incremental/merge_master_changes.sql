-- The master after all changes, with what happened to each prescriber.
SELECT *, CASE WHEN last_change_id IS NULL THEN 'unchanged'
    WHEN hcp_id IN (SELECT hcp_id FROM hcp_master) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed_master
