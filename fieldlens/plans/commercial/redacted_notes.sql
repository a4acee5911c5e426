-- Every note with emails and titled names starred, and then its own prescriber's name tokens.
WITH names AS (
    SELECT hcp_id, list(DISTINCT lower(token)) AS name_tokens
    FROM (
        SELECT hcp_id, unnest(regexp_extract_all(hcp_full_name, '[\p{L}\p{Nd}]+')) AS token
        FROM hcp_master
    )
    GROUP BY hcp_id
), pieces AS (
    SELECT n.*, coalesce(name_tokens, []) AS own,
        '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]|Dr\.( \p{Lu}[\p{L}-]*){1,2}' AS pattern,
        regexp_extract_all(
            regexp_replace(note_text, pattern, '***', 'g'), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'
        ) AS parts,
        coalesce(len(regexp_extract_all(note_text, pattern)), 0)::INT AS n_pattern
    FROM field_notes n
    LEFT JOIN names USING (hcp_id)
)
SELECT note_id, hcp_id, doc_type, region, note_date,
    array_to_string([if(list_contains(own, lower(p)), '***', p) FOR p IN parts], '')
        AS redacted_text,
    n_pattern,
    coalesce(len([p FOR p IN parts IF list_contains(own, lower(p))]), 0)::INT AS n_known
FROM pieces
