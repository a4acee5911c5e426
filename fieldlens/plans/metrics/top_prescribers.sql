-- The five biggest prescribers of each product in each territory.
SELECT territory_id, product,
    row_number() OVER (market ORDER BY sum(quantity) DESC, hcp_id)::INT AS place, hcp_id,
    sum(quantity)::BIGINT AS volume, sum(quantity) / sum(sum(quantity)) OVER market AS share
FROM accepted
JOIN profiles USING (hcp_id)
GROUP BY territory_id, product, hcp_id
WINDOW market AS (PARTITION BY territory_id, product)
QUALIFY place <= 5
