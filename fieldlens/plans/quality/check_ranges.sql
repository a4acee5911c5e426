-- Values below and above the bounds of each checked column.
SELECT *, (n_below + n_above) / nullif(n_checked, 0) AS fail_rate
FROM (
    SELECT 'prescriptions', 'quantity',
        count(v), count(*) FILTER (v < 1), count(*) FILTER (v > 60)
    FROM (SELECT quantity AS v FROM prescriptions)
    UNION ALL
    SELECT 'prescriptions', 'copay_amount',
        count(v), count(*) FILTER (v < 20.00), count(*) FILTER (v > 400.99)
    FROM (SELECT copay_amount AS v FROM prescriptions)
    UNION ALL
    SELECT 'prescriptions', 'prescription_date',
        count(v), count(*) FILTER (v < '2024-06-30'), count(*) FILTER (v > '2026-06-30')
    FROM (SELECT prescription_date AS v FROM prescriptions)
    UNION ALL
    SELECT 'field_notes', 'note_date',
        count(v), count(*) FILTER (v < '2025-01-06'), count(*) FILTER (v > '2026-06-30')
    FROM (SELECT note_date AS v FROM field_notes)
    UNION ALL
    SELECT 'hcp_targeting', 'digital_engagement_score',
        count(v), count(*) FILTER (v < 0), count(*) FILTER (v > 100)
    FROM (SELECT digital_engagement_score AS v FROM hcp_targeting)
    UNION ALL
    SELECT 'territory_performance', 'market_penetration',
        count(v), count(*) FILTER (v < 0), count(*) FILTER (v > 1)
    FROM (SELECT market_penetration AS v FROM territory_performance)
    UNION ALL
    SELECT 'territory_performance', 'active_reps',
        count(v), count(*) FILTER (v < 3), count(*) FILTER (v > 25)
    FROM (SELECT active_reps AS v FROM territory_performance)
) checks (table_name, column_name, n_checked, n_below, n_above)
