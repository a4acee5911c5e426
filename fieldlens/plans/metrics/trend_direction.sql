-- Each prescriber's volume of each product in the last 90 days against the 90 before.
SELECT hcp_id, product, count(*) FILTER (age >= 90) AS prior_rows,
    count(*) FILTER (age < 90) AS recent_rows,
    coalesce(sum(quantity) FILTER (age >= 90), 0)::BIGINT AS prior_qty,
    coalesce(sum(quantity) FILTER (age < 90), 0)::BIGINT AS recent_qty,
    ['down', 'flat', 'up'][sign(recent_qty - prior_qty) + 2] AS trend,
    (recent_qty - prior_qty) / nullif(prior_qty, 0) AS change_ratio
FROM (SELECT *, DATE '2026-06-30' - prescription_date AS age FROM accepted)
WHERE age BETWEEN 0 AND 179
GROUP BY hcp_id, product
