-- The rows that each layer must hold after a refresh.
SELECT 'raw' AS layer, 'hcp_master' AS table_name, count(*) AS row_count FROM hcp_master
UNION ALL SELECT 'raw', 'hcp_targeting', count(*) FROM hcp_targeting
UNION ALL SELECT 'raw', 'territory_performance', count(*) FROM territory_performance
UNION ALL SELECT 'raw', 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'raw', 'field_notes', count(*) FROM field_notes
UNION ALL SELECT 'analytics', 'prescribers', count(*) FROM profiles
UNION ALL SELECT 'analytics', 'territories', count(*) FROM territory_performance
UNION ALL SELECT 'analytics', 'prescriptions', count(*) FROM accepted
UNION ALL SELECT 'analytics', 'notes', count(*) FROM usable_notes
UNION ALL
SELECT 'quarantine', 'prescriptions', count(*) FROM prescription_reasons WHERE reasons <> ''
UNION ALL
SELECT 'quarantine', 'notes', count(*) FROM field_notes ANTI JOIN usable_notes USING (note_id)
UNION ALL SELECT 'app', 'briefs', count(*) FROM profiles
