-- Unknown spellings with the one label that their closest known spellings mean, by comparing all.
WITH unknown_spellings AS (
    SELECT replace(column_name, 'hcp_', '') AS kind, lower(trim(raw_value, ' ')) AS spelling,
        count(*) AS n_rows
    FROM label_cells
    WHERE raw_value IS NOT NULL AND canonical IS NULL
    GROUP BY ALL
), compared AS (
    SELECT kind, u.spelling, canonical,
        regexp_replace(u.spelling, '[^\p{L}\p{Nd}]', '', 'g') AS typed,
        regexp_replace(a.spelling, '[^\p{L}\p{Nd}]', '', 'g') AS known,
        [typed] || [
            typed[:i - 1] || typed[i + 1:] FOR i IN range(1, length(typed) + 1)
            IF length(typed) >= 5 AND regexp_matches(typed[i], '\p{L}')
        ] AS typed_forms,
        [known] || [
            known[:i - 1] || known[i + 1:] FOR i IN range(1, length(known) + 1)
            IF length(known) >= 5 AND regexp_matches(known[i], '\p{L}')
        ] AS known_forms
    FROM unknown_spellings u
    JOIN label_aliases a USING (kind)
), closest AS (
    SELECT *
    FROM compared
    WHERE list_has_any(typed_forms, known_forms)
    QUALIFY rank() OVER (PARTITION BY kind, spelling ORDER BY typed <> known) = 1
)
SELECT kind, spelling, n_rows,
    CASE WHEN count(DISTINCT canonical) = 1 THEN min(canonical) END AS suggestion
FROM unknown_spellings
LEFT JOIN closest USING (kind, spelling)
GROUP BY ALL
