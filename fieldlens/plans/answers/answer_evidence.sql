-- Recent volume per prescriber and product, with the notes on it and the request behind it.
WITH figures AS (
    SELECT hcp_id, product, sum(quantity)::BIGINT AS volume, count(*) AS n_source_rows
    FROM accepted
    WHERE product IS NOT NULL AND DATE '2026-06-30' - prescription_date BETWEEN 0 AND 89
    GROUP BY ALL
), cited AS (
    SELECT hcp_id, token, array_to_string(list(note_id ORDER BY note_rank)[:3], ',') AS ids
    FROM ranked_notes
    JOIN (SELECT DISTINCT note_id, token FROM note_tokens) USING (note_id)
    GROUP BY ALL
)
SELECT f.*, coalesce(ids, '') AS note_ids, if(ids IS NULL, 'metrics', 'both') AS tool,
    '{"measures":["volume"],"filters":{"hcp_id":' || to_json(f.hcp_id) || ',"product":'
        || to_json(product) || ',"date":{"low":"2026-04-02","high":"2026-06-30"}}}' AS request
FROM figures f
LEFT JOIN cited c ON c.hcp_id = f.hcp_id AND token = lower(product)
