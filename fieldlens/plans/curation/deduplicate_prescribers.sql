-- Each profile with the number of rows, and of different rows, that it stands for.
SELECT p.*,
    (SELECT count(*) FROM hcp_master WHERE hcp_id = p.hcp_id) AS n_copies,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM hcp_master) WHERE hcp_id = p.hcp_id) AS n_variants
FROM profiles p
