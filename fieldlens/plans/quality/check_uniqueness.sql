-- Business keys held by several rows, with the number of different rows among them.
SELECT table_name, hcp_id, product, event_date, count(*) AS n_rows,
    count(DISTINCT content) AS n_variants,
    if(count(DISTINCT content) = 1, 'exact', 'conflicting') AS kind
FROM (
    SELECT 'hcp_master' AS table_name, hcp_id, NULL AS product, NULL::DATE AS event_date,
        [hcp_full_name, email, specialty, country, territory_id, hcp_tier, onboarded_date::TEXT]
            AS content
    FROM hcp_master
    UNION ALL
    SELECT 'prescriptions', hcp_id, product, prescription_date, [quantity::TEXT, copay_amount::TEXT]
    FROM prescriptions
    WHERE product IS NOT NULL
    UNION ALL
    SELECT 'field_notes', hcp_id, NULL, note_date, [doc_type, region, note_text] FROM field_notes
)
WHERE hcp_id IS NOT NULL
GROUP BY table_name, hcp_id, product, event_date
HAVING count(*) > 1
