-- Prescriber ids on prescriptions and notes in their standard form.
WITH raw (table_name, row_id, raw_hcp_id) AS (
    SELECT 'prescriptions', prescription_id, hcp_id FROM prescriptions
    UNION ALL SELECT 'field_notes', note_id, hcp_id FROM field_notes
), repaired AS (
    SELECT *, ltrim(regexp_extract(raw_hcp_id, '[0-9]+'), '0') AS digits,
        CASE WHEN regexp_full_match(trim(raw_hcp_id, ' '), '([Hh][Cc][Pp])?[-_ ]?[0-9]+')
            THEN 'HCP_' || repeat('0', 8 - length(digits)) || digits END AS hcp_id
    FROM raw
)
SELECT table_name, row_id, raw_hcp_id, hcp_id,
    CASE WHEN coalesce(trim(raw_hcp_id, ' '), '') = '' THEN 'missing'
        WHEN hcp_id IS NULL THEN 'invalid'
        WHEN hcp_id = raw_hcp_id THEN 'clean' ELSE 'repaired' END AS status,
    coalesce(hcp_id IN (SELECT hcp_id FROM hcp_master), false) AS known
FROM repaired
