-- Confusion counts of the rule-based tool choice against the labels.
WITH pairs AS (
    SELECT *, unnest(['metrics', 'notes', 'both', 'none']) AS tool
    FROM (SELECT unnest(['metrics', 'notes', 'both', 'none']) AS expected_tool)
), counts AS (
    SELECT expected_tool, tool AS chosen_tool, count(question_id) AS n_questions
    FROM pairs
    LEFT JOIN routed_questions USING (expected_tool, tool)
    GROUP BY ALL
)
SELECT *,
    n_questions / nullif(sum(n_questions) OVER (PARTITION BY chosen_tool), 0) AS share_of_chosen,
    n_questions / nullif(sum(n_questions) OVER (PARTITION BY expected_tool), 0) AS share_of_expected
FROM counts
