-- Each prescriber's volume in the last 90 days and in the 90 days before.
SELECT *, CASE WHEN recent_qty < prior_qty THEN 'down'
    WHEN recent_qty = prior_qty THEN 'flat' ELSE 'up' END AS trend
FROM (
    SELECT hcp_id,
        coalesce(sum(quantity) FILTER (age BETWEEN 90 AND 179), 0)::BIGINT AS prior_qty,
        coalesce(sum(quantity) FILTER (age BETWEEN 0 AND 89), 0)::BIGINT AS recent_qty
    FROM profiles
    LEFT JOIN (SELECT *, DATE '2026-06-30' - prescription_date AS age FROM accepted) USING (hcp_id)
    GROUP BY hcp_id
)
