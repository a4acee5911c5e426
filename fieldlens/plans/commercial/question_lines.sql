-- The tokens of each question as one line, with a space before and after each.
SELECT question_id, ' ' || string_agg(token, ' ' ORDER BY place) || ' ' AS line
FROM question_tokens
GROUP BY question_id
