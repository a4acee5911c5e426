-- Recency, frequency, volume and top product of every prescriber.
WITH so_far AS (
    SELECT * FROM accepted WHERE prescription_date <= DATE '2026-06-30'
), leaders AS (
    SELECT hcp_id, product AS top_product, sum(quantity) AS top_volume
    FROM so_far
    WHERE product IS NOT NULL
    GROUP BY hcp_id, product
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY top_volume DESC, product) = 1
)
SELECT hcp_id, count(quantity) AS n_prescriptions, coalesce(sum(quantity), 0)::BIGINT AS volume,
    count(DISTINCT month)::INT AS active_months, count(DISTINCT product)::INT AS n_products,
    (DATE '2026-06-30' - max(prescription_date))::INT AS recency_days,
    avg(copay_amount) AS avg_copay, top_product, top_volume / sum(quantity) AS top_share
FROM profiles
LEFT JOIN so_far USING (hcp_id)
LEFT JOIN leaders USING (hcp_id)
GROUP BY hcp_id, top_product, top_volume
