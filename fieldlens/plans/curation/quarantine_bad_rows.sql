-- The rejected prescriptions and notes with their reasons.
SELECT 'prescriptions' AS table_name, prescription_id AS row_id, hcp_id, quantity, reasons
FROM prescription_reasons
WHERE reasons <> ''
UNION ALL
SELECT 'field_notes', note_id, hcp_id, NULL, 'no_text'
FROM field_notes
ANTI JOIN usable_notes USING (note_id)
