-- Whether each many-to-one link holds, found by really running its left join.
WITH children (stage, child_table, parent_table, key) AS (
    SELECT 'raw', 'prescriptions', 'hcp_master', hcp_id FROM prescriptions
    UNION ALL SELECT 'raw', 'field_notes', 'hcp_master', hcp_id FROM field_notes
    UNION ALL SELECT 'raw', 'hcp_master', 'hcp_targeting', hcp_id FROM hcp_master
    UNION ALL SELECT 'raw', 'hcp_master', 'territory_performance', territory_id FROM hcp_master
    UNION ALL SELECT 'curated', 'prescriptions', 'hcp_master', hcp_id FROM accepted
    UNION ALL SELECT 'curated', 'field_notes', 'hcp_master', hcp_id FROM usable_notes
    UNION ALL SELECT 'curated', 'hcp_master', 'hcp_targeting', hcp_id FROM profiles
    UNION ALL SELECT 'curated', 'hcp_master', 'territory_performance', territory_id FROM profiles
), parents (stage, parent_table, key) AS (
    SELECT 'raw', 'hcp_master', hcp_id FROM hcp_master
    UNION ALL SELECT 'curated', 'hcp_master', hcp_id FROM profiles
    UNION ALL SELECT unnest(['raw', 'curated']), 'hcp_targeting', hcp_id FROM hcp_targeting
    UNION ALL
    SELECT unnest(['raw', 'curated']), 'territory_performance', territory_id
    FROM territory_performance
), links AS (
    SELECT unnest(['raw', 'curated']) AS stage, *
    FROM (
        VALUES ('prescriptions', 'hcp_master'), ('field_notes', 'hcp_master'),
            ('hcp_master', 'hcp_targeting'), ('hcp_master', 'territory_performance')
    ) listed (child_table, parent_table)
), repeated AS (
    SELECT stage, parent_table, count(*) AS n_repeated_keys
    FROM (SELECT stage, parent_table, key FROM parents GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
), joined AS (
    SELECT c.stage, child_table, c.parent_table, count(c.key) - count(p.key) AS n_unresolved,
        count(*) - count(DISTINCT child_row) AS n_extra_rows
    FROM (SELECT *, row_number() OVER () AS child_row FROM children) c
    LEFT JOIN parents p ON p.stage = c.stage AND p.parent_table = c.parent_table AND p.key = c.key
    GROUP BY ALL
)
SELECT stage, child_table, parent_table, coalesce(n_repeated_keys, 0) AS n_repeated_keys,
    coalesce(n_unresolved, 0) AS n_unresolved, coalesce(n_extra_rows, 0) AS n_extra_rows,
    CASE WHEN n_repeated_keys > 0 THEN 'error' WHEN n_unresolved > 0 THEN 'warning' ELSE 'ok' END
        AS verdict
FROM links
LEFT JOIN repeated USING (stage, parent_table)
LEFT JOIN joined USING (stage, child_table, parent_table)
