-- The cosine of every usable search embedding with every usable note embedding, by brute force.
WITH embedded AS (
    SELECT search_id, NULL AS note_id, embedding::DOUBLE[] AS v FROM saved_searches
    UNION ALL
    SELECT NULL, note_id, embedding::DOUBLE[] FROM note_vectors
), coordinates AS (
    SELECT search_id, note_id, unnest(v) AS x, unnest(range(32)) AS axis
    FROM embedded
    WHERE len(v) = 32 AND len([x FOR x IN v IF isfinite(x)]) = 32
        AND len([x FOR x IN v IF x <> 0]) > 0
)
SELECT s.search_id, n.note_id,
    sum(s.x * n.x) / (sqrt(sum(s.x * s.x)) * sqrt(sum(n.x * n.x))) AS cosine
FROM coordinates s
JOIN coordinates n USING (axis)
WHERE s.search_id IS NOT NULL AND n.note_id IS NOT NULL
GROUP BY ALL
