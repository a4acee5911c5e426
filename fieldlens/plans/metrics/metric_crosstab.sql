-- Volume by product and quarter with tiers as columns, and all margins.
SELECT ['product_quarter', 'product', 'quarter', 'total'][grouping(product, quarter) + 1] AS grain,
    product, quarter,
    coalesce(sum(quantity) FILTER (tier = 'Tier 1'), 0)::BIGINT AS tier_1,
    coalesce(sum(quantity) FILTER (tier = 'Tier 2'), 0)::BIGINT AS tier_2,
    coalesce(sum(quantity) FILTER (tier = 'Tier 3'), 0)::BIGINT AS tier_3,
    coalesce(sum(quantity), 0)::BIGINT - tier_1 - tier_2 - tier_3 AS tier_other,
    coalesce(sum(quantity), 0)::BIGINT AS volume
FROM (SELECT *, date_trunc('quarter', prescription_date)::DATE AS quarter FROM accepted)
JOIN prescribers USING (hcp_id)
GROUP BY CUBE (product, quarter)
