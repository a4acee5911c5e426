-- The notes in which each prescriber's family name or address can be read.
WITH leaks AS (
    SELECT m.hcp_id, note_id, note_date, 'name' AS via
    FROM hcp_master m
    JOIN field_notes USING (hcp_id)
    JOIN note_tokens USING (note_id)
    WHERE token = lower(regexp_extract_all(hcp_full_name, '[\p{L}\p{Nd}]+')[-1])
    UNION
    SELECT m.hcp_id, note_id, note_date, 'email'
    FROM hcp_master m
    JOIN (
        SELECT note_id, note_date, lower(unnest(
            regexp_extract_all(note_text, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]')
        )) AS address
        FROM field_notes
    ) ON address = lower(trim(email, ' '))
)
SELECT hcp_id, count(*) FILTER (via = 'name') AS n_name_notes,
    count(*) FILTER (via = 'email') AS n_email_notes, max(note_date) AS last_leak_date
FROM leaks
GROUP BY hcp_id
