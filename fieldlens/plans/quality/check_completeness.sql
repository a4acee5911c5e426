-- Null and blank values in every string column of the five source tables.
SELECT *, (n_null + n_blank) / nullif(n_rows, 0) AS missing_rate
FROM (
    SELECT table_name, column_name, sum(weight)::BIGINT AS n_rows,
        count(*) FILTER (weight = 1 AND value IS NULL) AS n_null,
        count(*) FILTER (trim(value, ' ') = '') AS n_blank
    FROM text_cells
    WHERE table_name NOT IN ('hcp_changes', 'rep_questions')
    GROUP BY ALL
)
