-- The glossary with each phrase as a list of tokens.
SELECT kind, phrase, concept,
    [lower(t) FOR t IN regexp_extract_all(phrase, '[\p{L}\p{Nd}]+')] AS words
FROM glossary
