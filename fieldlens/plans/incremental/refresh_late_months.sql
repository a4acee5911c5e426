-- Monthly volumes as a full rebuild, with what arrived from June 2026 on.
SELECT month, hcp_id, count(*) AS n_prescriptions, sum(quantity)::BIGINT AS volume,
    coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS added_volume,
    bool_or(bool_or(is_new)) OVER (PARTITION BY month) AS month_rewritten
FROM (SELECT *, received_at >= TIMESTAMP '2026-06-01' AS is_new FROM accepted)
GROUP BY month, hcp_id
