-- Every prescriber's volume in each of 25 months, with its change and three-month mean.
WITH calendar AS (
    SELECT hcp_id,
        unnest(generate_series(DATE '2024-06-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
            AS month
    FROM profiles
), monthly AS (
    SELECT hcp_id, month, coalesce(sum(quantity), 0)::BIGINT AS volume
    FROM calendar
    LEFT JOIN accepted USING (hcp_id, month)
    GROUP BY ALL
)
SELECT *, volume - lag(volume) OVER history AS volume_change,
    avg(volume) OVER (history ROWS 2 PRECEDING) AS moving_avg
FROM monthly
WINDOW history AS (PARTITION BY hcp_id ORDER BY month)
