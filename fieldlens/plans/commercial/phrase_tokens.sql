-- One row per token of each glossary phrase; shift is its distance from the first.
SELECT kind, phrase, concept, len(words) AS n_words, unnest(words) AS token,
    unnest(range(len(words))) AS shift
FROM phrases
