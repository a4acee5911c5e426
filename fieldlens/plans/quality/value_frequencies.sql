-- The twenty commonest values of each label and key column.
SELECT table_name, column_name,
    row_number() OVER (same_column ORDER BY count(*) DESC, value NULLS LAST)::INT AS value_rank,
    value AS raw_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER same_column AS share
FROM text_cells
WHERE weight = 1 AND table_name || '.' || column_name IN (
    'hcp_master.specialty', 'hcp_master.country', 'hcp_master.hcp_tier', 'hcp_master.territory_id',
    'hcp_targeting.priority', 'hcp_targeting.hcp_tier',
    'prescriptions.product', 'prescriptions.hcp_id',
    'field_notes.doc_type', 'field_notes.region', 'field_notes.hcp_id'
)
GROUP BY table_name, column_name, value
WINDOW same_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 20
