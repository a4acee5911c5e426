-- The sizes of generated tables that follow the source tables.
SELECT 'HCP_MASTER' AS tbl, count(*) + least(count(*), 500) AS row_count FROM profiles
UNION ALL SELECT 'HCP_TARGETING', count(*) FROM profiles
UNION ALL SELECT 'TERRITORY_PERFORMANCE', 200
UNION ALL SELECT 'PRESCRIPTIONS', count(*) FROM prescriptions
UNION ALL SELECT 'FIELD_NOTES', count(*) FROM field_notes
