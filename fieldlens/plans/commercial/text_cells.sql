-- Every value of every string column. A row of weight 0 lists even an empty table's columns.
SELECT 'hcp_master' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM hcp_master UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    hcp_id, hcp_full_name, email, specialty, country, territory_id, hcp_tier
))
UNION ALL
SELECT 'hcp_targeting' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM hcp_targeting UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    hcp_id, priority, hcp_tier
))
UNION ALL
SELECT 'territory_performance' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM territory_performance UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    territory_id, region
))
UNION ALL
SELECT 'prescriptions' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM prescriptions UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    prescription_id, hcp_id, product
))
UNION ALL
SELECT 'field_notes' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM field_notes UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    note_id, doc_type, hcp_id, region, note_text
))
UNION ALL
SELECT 'hcp_changes' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM hcp_changes UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    hcp_id, change_type, hcp_full_name, email, specialty, country, territory_id, hcp_tier
))
UNION ALL
SELECT 'rep_questions' AS table_name, column_name, value, weight
FROM (SELECT *, 1 AS weight FROM rep_questions UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    hcp_id, question_text, expected_tool
))
