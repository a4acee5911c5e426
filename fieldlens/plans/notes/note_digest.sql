-- Notes per region, month and theme, product or competitor.
SELECT region, month, kind, concept, count(DISTINCT note_id) AS n_notes,
    count(DISTINCT hcp_id) AS n_prescribers, count(DISTINCT note_id) / any_value(n_all) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY region, month) AS n_all FROM usable_notes)
JOIN note_matches USING (note_id)
WHERE kind IN ('theme', 'product', 'competitor')
GROUP BY ALL
