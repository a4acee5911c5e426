-- Every prescription with its canonical product and its defects.
SELECT r.* REPLACE (a.canonical AS product), r.product AS raw_product,
    date_trunc('month', prescription_date)::DATE AS month,
    hcp_id IS NULL AS null_hcp,
    hcp_id IS NOT NULL AND hcp_id NOT IN (SELECT hcp_id FROM hcp_master) AS unknown_hcp,
    coalesce(quantity, 0) <= 0 AS bad_quantity
FROM prescriptions r
LEFT JOIN label_aliases a ON a.kind = 'product' AND a.spelling = lower(trim(r.product, ' '))
