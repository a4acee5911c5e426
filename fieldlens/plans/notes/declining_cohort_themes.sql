-- How common each theme is among prescribers who trend down and among the rest.
WITH having_theme AS (
    SELECT DISTINCT hcp_id, trend, concept
    FROM prescriber_trends
    JOIN field_notes USING (hcp_id)
    JOIN note_matches USING (note_id)
    WHERE kind = 'theme' AND DATE '2026-06-30' - note_date BETWEEN 0 AND 179
), counts AS (
    SELECT concept AS theme, count(*) FILTER (trend = 'down') AS n_down,
        count(*) FILTER (trend <> 'down') AS n_other
    FROM (SELECT DISTINCT concept FROM glossary WHERE kind = 'theme')
    LEFT JOIN having_theme USING (concept)
    GROUP BY concept
), rates AS (
    SELECT *,
        n_down / (SELECT nullif(count(*), 0) FROM prescriber_trends WHERE trend = 'down')
            AS down_rate,
        n_other / (SELECT nullif(count(*), 0) FROM prescriber_trends WHERE trend <> 'down')
            AS other_rate
    FROM counts
)
SELECT *, down_rate / nullif(other_rate, 0) AS lift FROM rates
