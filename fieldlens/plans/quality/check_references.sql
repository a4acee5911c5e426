-- Null keys, orphans and childless parents of every link.
WITH children (child_table, key) AS (
    SELECT 'prescriptions', hcp_id FROM prescriptions
    UNION ALL SELECT 'field_notes', hcp_id FROM field_notes
    UNION ALL SELECT 'hcp_targeting', hcp_id FROM hcp_targeting
    UNION ALL SELECT 'hcp_master', territory_id FROM hcp_master
    UNION ALL SELECT 'note_vectors', note_id FROM note_vectors
), parents (parent_table, key) AS (
    SELECT DISTINCT 'hcp_master', hcp_id FROM hcp_master
    UNION ALL SELECT 'territory_performance', territory_id FROM territory_performance
    UNION ALL SELECT 'field_notes', note_id FROM field_notes
), links (child_table, parent_table) AS (
    VALUES ('prescriptions', 'hcp_master'), ('field_notes', 'hcp_master'),
        ('hcp_targeting', 'hcp_master'), ('hcp_master', 'territory_performance'),
        ('note_vectors', 'field_notes')
)
SELECT l.child_table, l.parent_table, count(c.child_table) AS n_rows,
    count(c.child_table) - count(c.key) AS n_null,
    count(c.key) - count(p.key) AS n_orphan_rows,
    count(DISTINCT c.key) - count(DISTINCT p.key) AS n_orphan_keys,
    (SELECT count(*) FROM parents WHERE parent_table = l.parent_table) - count(DISTINCT p.key)
        AS n_childless
FROM links l
LEFT JOIN children c ON c.child_table = l.child_table
LEFT JOIN parents p ON p.parent_table = l.parent_table AND p.key = c.key
GROUP BY l.child_table, l.parent_table
