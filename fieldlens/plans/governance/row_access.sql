-- How much data each user's grants make visible.
WITH visible AS (
    SELECT DISTINCT user_id, hcp_id FROM granted_prescribers
), prescribed AS (
    SELECT user_id, count(*) AS n, sum(quantity) FILTER (quantity > 0) AS volume
    FROM visible JOIN prescriptions USING (hcp_id)
    GROUP BY user_id
), noted AS (
    SELECT user_id, count(*) AS n FROM visible JOIN field_notes USING (hcp_id) GROUP BY user_id
)
SELECT user_id, (SELECT count(*) FROM visible WHERE user_id = u.user_id) AS n_prescribers,
    coalesce(prescribed.n, 0) AS n_prescriptions, coalesce(volume, 0)::BIGINT AS volume,
    coalesce(noted.n, 0) AS n_notes
FROM (SELECT DISTINCT user_id FROM user_grants) u
LEFT JOIN prescribed USING (user_id)
LEFT JOIN noted USING (user_id)
