-- The days of arrival on which a defect rate is above its threshold.
SELECT received_at::DATE AS window_day, rule, count(*) AS n_checked,
    count(*) FILTER (failed) AS n_failed, n_failed / n_checked AS fail_rate
FROM prescription_defects
GROUP BY window_day, rule
HAVING n_failed * 100 > n_checked * if(rule = 'bad_quantity', 5, 10)
