-- The master, and once more every row with one of the ids of its first 500 rows.
SELECT * FROM hcp_master
UNION ALL
SELECT m.*
FROM hcp_master m
QUALIFY rank() OVER (ORDER BY hcp_id) <= 500
