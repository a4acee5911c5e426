-- Every row that erasing the deleted prescribers removes, unlinks or scrubs.
WITH erased AS (
    SELECT hcp_id FROM winning_changes WHERE change_type = 'delete'
), identifiers AS (
    SELECT lower(trim(unnest([email, hcp_full_name]), ' ')) AS identifier
    FROM (FROM hcp_master UNION ALL BY NAME FROM hcp_changes)
    SEMI JOIN erased USING (hcp_id)
), owned (table_name, row_id, action, hcp_id) AS (
    SELECT 'hcp_master', hcp_id, 'deleted', hcp_id FROM hcp_master
    UNION ALL SELECT 'hcp_targeting', hcp_id, 'deleted', hcp_id FROM hcp_targeting
    UNION ALL SELECT 'field_notes', note_id, 'deleted', hcp_id FROM field_notes
    UNION ALL SELECT 'note_vectors', note_id, 'deleted', hcp_id
        FROM note_vectors JOIN field_notes USING (note_id)
    UNION ALL SELECT 'hcp_changes', change_id::VARCHAR, 'deleted', hcp_id
        FROM hcp_changes WHERE change_type IS DISTINCT FROM 'delete'
    UNION ALL SELECT 'prescriptions', prescription_id, 'unlinked', hcp_id FROM prescriptions
    UNION ALL SELECT 'rep_questions', question_id::VARCHAR, 'unlinked', hcp_id FROM rep_questions
), mentions AS (
    SELECT note_id, lower(unnest(regexp_extract_all(
        note_text, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]|Dr\.( \p{Lu}[\p{L}-]*){1,2}'
    ))) AS identifier
    FROM field_notes ANTI JOIN erased USING (hcp_id)
)
SELECT table_name, row_id, action, count(*) AS n_rows, 0 AS n_replaced
FROM owned SEMI JOIN erased USING (hcp_id)
GROUP BY ALL
UNION ALL
SELECT 'field_notes', note_id, 'scrubbed', 1, count(*)::INT
FROM mentions SEMI JOIN identifiers USING (identifier)
GROUP BY note_id
