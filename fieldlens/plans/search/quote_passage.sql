-- For each question, the sentence of its prescriber's notes that shares most tokens with it.
SELECT question_id, note_id, start_offset, sentence AS quote, count(DISTINCT token)::INT AS overlap
FROM rep_questions
JOIN question_tokens USING (question_id)
JOIN (SELECT *, unnest(words) AS token FROM note_sentences) USING (hcp_id, token)
GROUP BY question_id, note_id, note_date, start_offset, sentence
QUALIFY row_number() OVER (
    PARTITION BY question_id ORDER BY overlap DESC, note_date DESC, note_id DESC, start_offset
) = 1
