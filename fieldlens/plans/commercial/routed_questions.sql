-- Every question with the tool that its phrases call for.
SELECT *, CASE WHEN numbers AND notes THEN 'both' WHEN numbers THEN 'metrics'
    WHEN notes THEN 'notes' ELSE 'none' END AS tool
FROM (
    SELECT *,
        question_id IN (SELECT question_id FROM question_matches WHERE kind = 'measure') AS numbers,
        question_id IN (
            SELECT question_id FROM question_matches WHERE kind IN ('cue', 'theme', 'competitor')
        ) AS notes
    FROM rep_questions
)
