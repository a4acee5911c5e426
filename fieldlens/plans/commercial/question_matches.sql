-- The distinct glossary concepts that each question names.
SELECT DISTINCT question_id, kind, concept
FROM question_tokens
JOIN phrase_tokens USING (token)
GROUP BY question_id, kind, phrase, concept, n_words, place - shift
HAVING count(*) = n_words
