-- The measures, dimensions and filters that each question names, and its tool.
SELECT question_id,
    coalesce(string_agg(concept, ',' ORDER BY concept) FILTER (kind = 'measure'), '') AS measures,
    coalesce(string_agg(concept, ',' ORDER BY concept)
        FILTER (kind = 'dimension'), '') AS dimensions,
    coalesce(string_agg(kind || '=' || concept, ',' ORDER BY kind || '=' || concept)
        FILTER (kind IN ('product', 'tier', 'region')), '') AS filters,
    tool
FROM routed_questions
LEFT JOIN question_matches USING (question_id)
GROUP BY question_id, tool
