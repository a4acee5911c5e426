-- The products, competitors, cities and figures that each note names.
WITH named AS (
    SELECT note_id,
        string_agg(DISTINCT concept, ',' ORDER BY concept) FILTER (kind = 'product') AS products,
        string_agg(DISTINCT concept, ',' ORDER BY concept) FILTER (kind = 'competitor')
            AS competitors,
        string_agg(DISTINCT concept, ',' ORDER BY concept) FILTER (kind = 'city') AS cities
    FROM note_matches
    GROUP BY note_id
), figures AS (
    SELECT note_id,
        upper(arg_min(token, place) FILTER (token IN ('q1', 'q2', 'q3', 'q4'))) AS quarter,
        (arg_min(token, place) FILTER (is_number AND unit = 'patients'))::INT AS n_patients,
        (arg_min(token, place) FILTER (is_number AND unit = 'weeks'))::INT AS n_weeks
    FROM (
        SELECT *, regexp_full_match(token, '[0-9]{1,4}') AS is_number,
            lead(token) OVER (PARTITION BY note_id ORDER BY place) AS unit
        FROM note_tokens
    )
    GROUP BY note_id
)
SELECT note_id, coalesce(products, '') AS products, coalesce(competitors, '') AS competitors,
    coalesce(cities, '') AS cities, quarter, n_patients, n_weeks
FROM field_notes
LEFT JOIN named USING (note_id)
LEFT JOIN figures USING (note_id)
