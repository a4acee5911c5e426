-- Prescriptions and notes with the same content as one that arrived before them.
SELECT table_name, row_id, first_value(row_id) OVER alike AS original_id, hcp_id,
    (received_at::DATE - (first_value(received_at) OVER alike)::DATE)::INT AS days_later
FROM (
    SELECT 'prescriptions', prescription_id, hcp_id, received_at,
        [product, prescription_date::TEXT, quantity::TEXT, copay_amount::TEXT]
    FROM prescriptions
    UNION ALL
    SELECT 'field_notes', note_id, hcp_id, received_at,
        [doc_type, region, note_date::TEXT, note_text]
    FROM field_notes
) sent (table_name, row_id, hcp_id, received_at, content)
WINDOW alike AS (PARTITION BY table_name, hcp_id, content ORDER BY received_at, row_id)
QUALIFY row_id <> original_id
