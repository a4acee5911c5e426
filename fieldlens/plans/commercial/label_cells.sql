-- Every stored label with its canonical form.
SELECT table_name, column_name, row_id, raw_value, canonical
FROM (
    SELECT 'hcp_master', 'country', 'country', hcp_id, country FROM hcp_master
    UNION ALL SELECT 'hcp_master', 'hcp_tier', 'tier', hcp_id, hcp_tier FROM hcp_master
    UNION ALL SELECT 'hcp_targeting', 'priority', 'priority', hcp_id, priority FROM hcp_targeting
    UNION ALL SELECT 'hcp_targeting', 'hcp_tier', 'tier', hcp_id, hcp_tier FROM hcp_targeting
    UNION ALL
    SELECT 'prescriptions', 'product', 'product', prescription_id, product FROM prescriptions
) c (table_name, column_name, kind, row_id, raw_value)
LEFT JOIN label_aliases a ON a.kind = c.kind AND a.spelling = lower(trim(raw_value, ' '))
