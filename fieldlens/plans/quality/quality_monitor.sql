-- Monthly defect rates of prescriptions against their thresholds.
SELECT *, lag(fail_rate) OVER (PARTITION BY rule ORDER BY month) AS previous_rate,
    fail_rate > previous_rate AS worsened,
    n_failed * 100 > n_checked * MAP {'null_hcp': 3, 'unknown_hcp': 5, 'bad_quantity': 2}[rule]
        AS breach
FROM (
    SELECT rule, month, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed,
        n_failed / n_checked AS fail_rate
    FROM prescription_defects
    GROUP BY rule, month
)
