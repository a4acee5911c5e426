-- The answers and their redacted quotes, for the questions whose asker may see the prescriber.
WITH served AS (
    SELECT question_id, tool, volume, note_id
    FROM rep_questions
    SEMI JOIN granted_prescribers USING (user_id, hcp_id)
    JOIN question_answers USING (question_id)
)
SELECT question_id, tool IS NOT NULL AS allowed, tool, volume, note_id, redacted_text AS quote
FROM rep_questions
LEFT JOIN served USING (question_id)
LEFT JOIN redacted_notes USING (note_id)
