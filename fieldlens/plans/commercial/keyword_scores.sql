-- The BM25 score of every saved search and note that share a term.
WITH asked AS (
    SELECT DISTINCT search_id,
        lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+'))) AS term
    FROM saved_searches
), corpus AS (
    SELECT count(DISTINCT note_id) AS n, sum(tf) / count(DISTINCT note_id) AS avg_len
    FROM note_postings
)
SELECT search_id, note_id, sum(
    ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * doc_len / (SELECT avg_len FROM corpus)))
) AS score
FROM asked
JOIN note_postings USING (term)
GROUP BY search_id, note_id
