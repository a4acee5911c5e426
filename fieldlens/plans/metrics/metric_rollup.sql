-- Subtotals from the grand total down through region and territory to product.
SELECT (3 - bit_count(grouping(region, territory_id, product)))::INT AS depth,
    region, territory_id, product, count(*) AS n_prescriptions,
    coalesce(sum(quantity), 0)::BIGINT AS volume, count(DISTINCT hcp_id) AS n_prescribers
FROM accepted
JOIN prescribers USING (hcp_id)
GROUP BY ROLLUP (region, territory_id, product)
