-- The same rules on the raw and on the curated rows.
WITH master_rows AS (
    SELECT false AS curated, hcp_id, hcp_full_name, country FROM hcp_master
    UNION ALL SELECT true, hcp_id, hcp_full_name, country FROM prescribers
), prescription_rows AS (
    SELECT false AS curated, hcp_id, quantity, product FROM prescriptions
    UNION ALL SELECT true, hcp_id, quantity, product FROM accepted
), note_rows AS (
    SELECT false AS curated, hcp_id, note_text FROM field_notes
    UNION ALL SELECT true, hcp_id, note_text FROM usable_notes
), standard AS (
    SELECT kind, canonical FROM label_aliases WHERE spelling = lower(trim(canonical, ' '))
), verdicts (table_name, curated, failed) AS (
    SELECT 'hcp_master', curated, MAP {
        'repeated_id': row_number() OVER (PARTITION BY curated, hcp_id) > 1,
        'null_name': hcp_full_name IS NULL,
        'bad_country': canonical IS NULL
    }
    FROM master_rows LEFT JOIN standard ON kind = 'country' AND canonical = country
    UNION ALL
    SELECT 'prescriptions', curated, MAP {
        'unlinked': (hcp_id IN (SELECT hcp_id FROM hcp_master)) IS NOT true,
        'bad_quantity': coalesce(quantity, 0) <= 0,
        'bad_product': canonical IS NULL
    }
    FROM prescription_rows LEFT JOIN standard ON kind = 'product' AND canonical = product
    UNION ALL
    SELECT 'field_notes', curated, MAP {
        'unlinked': (hcp_id IN (SELECT hcp_id FROM hcp_master)) IS NOT true,
        'no_text': coalesce(trim(note_text, ' '), '') = ''
    }
    FROM note_rows
), rules (table_name, rule) AS (
    VALUES ('hcp_master', 'repeated_id'), ('hcp_master', 'null_name'),
        ('hcp_master', 'bad_country'), ('prescriptions', 'unlinked'),
        ('prescriptions', 'bad_quantity'), ('prescriptions', 'bad_product'),
        ('field_notes', 'unlinked'), ('field_notes', 'no_text')
)
SELECT table_name, rule, count(*) FILTER (NOT curated) AS rows_before,
    count(*) FILTER (curated) AS rows_after, rows_before - rows_after AS rows_removed,
    count(*) FILTER (NOT curated AND failed[rule]) AS failed_before,
    count(*) FILTER (curated AND failed[rule]) AS failed_after
FROM rules
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, rule
