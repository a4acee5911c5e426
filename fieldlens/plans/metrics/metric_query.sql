-- Prescribing to date by product, tier, specialty and country.
SELECT product, tier, specialty, country, count(*) AS n_prescriptions,
    sum(quantity)::BIGINT AS volume, avg(quantity) AS avg_quantity,
    coalesce(sum(copay_amount), 0)::DECIMAL(18, 2) AS copay_total,
    count(DISTINCT hcp_id) AS n_prescribers
FROM accepted
JOIN prescribers USING (hcp_id)
WHERE prescription_date <= DATE '2026-06-30'
GROUP BY ALL
