-- Each product's monthly volume beside the notes that mention it.
WITH prescribed AS (
    SELECT product, month, sum(quantity) AS units
    FROM accepted
    WHERE product IS NOT NULL
    GROUP BY ALL
), mentioned AS (
    SELECT concept AS product, month, count(DISTINCT note_id) AS mentions
    FROM usable_notes
    JOIN note_matches USING (note_id)
    WHERE kind = 'product'
    GROUP BY ALL
)
SELECT product, month, coalesce(units, 0)::BIGINT AS volume, coalesce(mentions, 0) AS n_notes,
    1000 * n_notes / units AS notes_per_1000
FROM prescribed
FULL JOIN mentioned USING (product, month)
