-- Term statistics of the redacted notes, one row per note and distinct term.
SELECT note_id, term, count(*)::INT AS tf,
    sum(count(*)) OVER (PARTITION BY note_id)::INT AS doc_len,
    count(*) OVER (PARTITION BY term) AS df
FROM (
    SELECT note_id, lower(unnest(regexp_extract_all(redacted_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM redacted_notes
)
GROUP BY note_id, term
