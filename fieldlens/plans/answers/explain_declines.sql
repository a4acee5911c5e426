-- Prescribers whose volume fell beyond chance, with the product that lost most and its notes.
WITH signed AS (
    SELECT hcp_id, product, if(age < 90, -quantity, quantity)::BIGINT AS lost
    FROM (SELECT *, DATE '2026-06-30' - prescription_date AS age FROM accepted)
    WHERE age BETWEEN 0 AND 179
), scores AS (
    SELECT hcp_id, sum(lost) / sqrt(sum(lost * lost)) AS z_score FROM signed GROUP BY hcp_id
), worst AS (
    SELECT hcp_id, product, sum(lost)::BIGINT AS product_lost_qty
    FROM signed
    WHERE product IS NOT NULL
    GROUP BY hcp_id, product
    HAVING sum(lost) > 0
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY sum(lost) DESC, product) = 1
), noted AS (
    SELECT hcp_id,
        string_agg(DISTINCT concept, ',' ORDER BY concept) FILTER (kind = 'theme') AS themes,
        string_agg(DISTINCT concept, ',' ORDER BY concept) FILTER (kind = 'competitor') AS rivals,
        first(note_id ORDER BY note_date DESC, note_id DESC) AS note_id
    FROM worst
    JOIN field_notes USING (hcp_id)
    JOIN (SELECT DISTINCT note_id, concept AS product FROM note_matches WHERE kind = 'product')
        USING (note_id, product)
    JOIN note_matches USING (note_id)
    WHERE DATE '2026-06-30' - note_date BETWEEN 0 AND 179
    GROUP BY hcp_id
)
SELECT hcp_id, prior_qty, recent_qty, z_score, product, product_lost_qty,
    coalesce(themes, '') AS themes, coalesce(rivals, '') AS competitors, note_id, quote
FROM prescriber_trends
JOIN scores USING (hcp_id)
LEFT JOIN worst USING (hcp_id)
LEFT JOIN noted USING (hcp_id)
LEFT JOIN (SELECT note_id, redacted_text AS quote FROM redacted_notes) USING (note_id)
WHERE z_score >= 1.645
