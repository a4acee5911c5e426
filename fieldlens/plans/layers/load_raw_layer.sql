-- The raw layer keeps every source row.
SELECT upper(name) AS tbl, row_count
FROM (
    SELECT
        (SELECT count(*) FROM hcp_master) AS hcp_master,
        (SELECT count(*) FROM hcp_targeting) AS hcp_targeting,
        (SELECT count(*) FROM territory_performance) AS territory_performance,
        (SELECT count(*) FROM prescriptions) AS prescriptions,
        (SELECT count(*) FROM field_notes) AS field_notes
) UNPIVOT (row_count FOR name IN (COLUMNS(*)))
