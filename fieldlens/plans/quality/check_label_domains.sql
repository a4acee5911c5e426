-- Each stored spelling with its canonical form and status.
SELECT table_name, column_name, raw_value, canonical,
    CASE WHEN raw_value IS NULL THEN 'missing' WHEN canonical IS NULL THEN 'unknown'
        WHEN raw_value = canonical THEN 'canonical' ELSE 'alias' END AS status,
    count(*) AS n_rows
FROM label_cells
GROUP BY ALL
