-- Every place where all the tokens of a glossary phrase follow each other in a note.
SELECT note_id, kind, concept, (place - shift)::INT AS start
FROM note_tokens
JOIN phrase_tokens USING (token)
GROUP BY note_id, kind, phrase, concept, n_words, place - shift
HAVING count(*) = n_words
