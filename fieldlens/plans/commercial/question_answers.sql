-- Each question's tool, figures and best note, found by pairing it with all its prescriber's rows.
WITH known AS (
    SELECT question_id, hcp_id, tool, asked_at::DATE AS day, (
        SELECT list(concept) FROM question_matches
        WHERE question_id = q.question_id AND kind = 'product'
    ) AS products
    FROM routed_questions q
    SEMI JOIN hcp_master USING (hcp_id)
), figures AS (
    SELECT question_id, count(*) FILTER (counts) AS n_prescriptions,
        coalesce(sum(quantity) FILTER (counts), 0)::BIGINT AS volume
    FROM (
        SELECT question_id, quantity,
            prescription_date <= day
                AND (products IS NULL OR list_contains(products, product)) AS counts
        FROM known
        LEFT JOIN accepted USING (hcp_id)
        WHERE tool IN ('metrics', 'both')
    )
    GROUP BY question_id
), shared AS (
    SELECT question_id, note_id, count(DISTINCT (kind, concept)) AS n_shared
    FROM (known JOIN question_matches USING (question_id))
    JOIN (field_notes JOIN note_matches USING (note_id)) USING (hcp_id, kind, concept)
    GROUP BY ALL
), cited AS (
    SELECT question_id, note_id
    FROM known
    JOIN field_notes USING (hcp_id)
    LEFT JOIN shared USING (question_id, note_id)
    WHERE tool IN ('notes', 'both') AND note_date <= day
        AND note_id IN (SELECT note_id FROM note_tokens)
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY coalesce(n_shared, 0) DESC, note_date DESC, note_id DESC
    ) = 1
)
SELECT question_id, tool, n_prescriptions, volume, note_id
FROM routed_questions
LEFT JOIN figures USING (question_id)
LEFT JOIN cited USING (question_id)
