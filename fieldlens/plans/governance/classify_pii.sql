-- How many values of each string column hold an email or a titled name.
SELECT table_name, column_name, detector, n_values, n_matches,
    n_matches / nullif(n_values, 0) AS match_rate,
    n_values > 0 AND n_matches * 100 >= n_values AS is_pii
FROM (
    SELECT table_name, column_name, count(value) AS n_values,
        count(*) FILTER (regexp_matches(value, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]'))
            AS email,
        count(*) FILTER (regexp_matches(value, 'Dr\.( \p{Lu}[\p{L}-]*){1,2}')) AS name
    FROM text_cells
    GROUP BY ALL
) UNPIVOT (n_matches FOR detector IN (email, name))
