-- Each active prescriber's totals and trend, computed at once.
SELECT hcp_id, count(*) AS n_prescriptions, sum(quantity)::BIGINT AS volume,
    max(prescription_date) AS last_date, prior_qty, recent_qty, trend
FROM accepted
JOIN prescriber_trends USING (hcp_id)
GROUP BY ALL
