-- The sentences of the redacted notes. Each break is first marked with a private-use character.
SELECT hcp_id, note_id, note_date,
    (sum(length(span)) OVER (PARTITION BY note_id ORDER BY place) - length(span))::INT
        AS start_offset,
    regexp_replace(span, '([.!?])[[:space:]]+$', '\1') AS sentence,
    list_distinct([lower(t) FOR t IN regexp_extract_all(span, '[\p{L}\p{Nd}]+')]) AS words
FROM (
    SELECT *, unnest(spans) AS span, generate_subscripts(spans, 1) AS place
    FROM (
        SELECT hcp_id, note_id, note_date, string_split(
            regexp_replace(redacted_text, '[.!?][[:space:]]+', '\0' || chr(57344), 'g'), chr(57344)
        ) AS spans
        FROM redacted_notes
    )
)
