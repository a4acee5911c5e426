-- Each day of calls on a prescriber, paired with all their accepted prescriptions.
WITH calls AS (
    SELECT hcp_id, note_date, count(DISTINCT note_id) AS n_notes,
        coalesce(list(DISTINCT concept ORDER BY concept) FILTER (kind = 'product'), []) AS named
    FROM field_notes
    SEMI JOIN hcp_master USING (hcp_id)
    LEFT JOIN note_matches USING (note_id)
    WHERE doc_type = 'Rep Call Note' AND note_date <= DATE '2026-06-30'
    GROUP BY ALL
), pairs AS (
    SELECT calls.*, quantity, list_contains(named, product) AS discussed,
        note_date - prescription_date BETWEEN 1 AND 30 AS earlier,
        prescription_date - note_date BETWEEN 1 AND 30
            AND prescription_date <= DATE '2026-06-30' AS later
    FROM calls LEFT JOIN accepted USING (hcp_id)
)
SELECT hcp_id, note_date, n_notes, coalesce(array_to_string(named, ','), '') AS products,
    coalesce(sum(quantity) FILTER (earlier), 0)::BIGINT AS before_qty,
    coalesce(sum(quantity) FILTER (later), 0)::BIGINT AS after_qty,
    coalesce(sum(quantity) FILTER (earlier AND discussed), 0)::BIGINT AS discussed_before,
    coalesce(sum(quantity) FILTER (later AND discussed), 0)::BIGINT AS discussed_after,
    note_date + 30 <= DATE '2026-06-30' AS complete
FROM pairs
GROUP BY hcp_id, note_date, n_notes, named
