-- What an inner join with prescriptions gives, found by really running it.
WITH partners (right_table, hcp_id) AS (
    SELECT 'hcp_master', hcp_id FROM hcp_master
    UNION ALL SELECT 'hcp_targeting', hcp_id FROM hcp_targeting
    UNION ALL SELECT 'field_notes', hcp_id FROM field_notes
), matched AS (
    SELECT right_table, prescription_id, quantity, count(*) AS pairs, sum(quantity) AS paired_qty
    FROM prescriptions
    JOIN partners USING (hcp_id)
    GROUP BY ALL
)
SELECT right_table, count(prescription_id) AS matched_rows,
    coalesce(sum(quantity), 0)::BIGINT AS matched_qty,
    coalesce(sum(pairs), 0)::BIGINT AS joined_rows,
    coalesce(sum(paired_qty), 0)::BIGINT AS joined_qty,
    coalesce(max(pairs), 0) AS max_fanout,
    joined_qty / nullif(matched_qty, 0) AS inflation
FROM (VALUES ('hcp_master'), ('hcp_targeting'), ('field_notes')) listed (right_table)
LEFT JOIN matched USING (right_table)
GROUP BY right_table
