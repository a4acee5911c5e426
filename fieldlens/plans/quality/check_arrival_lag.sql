-- How many days late each feed arrives, per month of arrival.
SELECT table_name, date_trunc('month', received_at)::DATE AS month, count(*) AS n_rows,
    count(*) FILTER (days > 2) AS n_late, count(*) FILTER (days < 0) AS n_early,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100]::INT AS p50_lag,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100]::INT AS p99_lag,
    max(days)::INT AS max_lag
FROM (
    SELECT 'prescriptions', received_at, received_at::DATE - prescription_date FROM prescriptions
    UNION ALL
    SELECT 'field_notes', received_at, received_at::DATE - note_date FROM field_notes
    UNION ALL
    SELECT 'hcp_changes', received_at, received_at::DATE - changed_at::DATE
    FROM (SELECT DISTINCT * FROM hcp_changes)
) lags (table_name, received_at, days)
GROUP BY table_name, month
