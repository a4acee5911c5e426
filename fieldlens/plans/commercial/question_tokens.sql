-- One row per token of each question, numbered from 1.
SELECT question_id, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
FROM (
    SELECT question_id, regexp_extract_all(question_text, '[\p{L}\p{Nd}]+') AS words
    FROM rep_questions
)
