-- Each prescriber's volume among those of the same specialty and country.
SELECT hcp_id, specialty, country, volume,
    dense_rank() OVER (peers ORDER BY volume DESC)::INT AS volume_rank,
    percent_rank() OVER (peers ORDER BY volume) AS percentile,
    volume / nullif(sum(volume) OVER peers, 0) AS share, priority, digital_engagement_score
FROM (
    SELECT *,
        (SELECT coalesce(sum(quantity), 0) FROM accepted WHERE hcp_id = p.hcp_id)::BIGINT
            AS volume
    FROM prescribers p
)
WINDOW peers AS (PARTITION BY specialty, country)
