-- Checked and failed rows for each of the standard rules.
WITH drift AS (
    SELECT table_name || '.' || column_name AS label
    FROM label_cells
    WHERE raw_value IS NOT NULL AND raw_value IS DISTINCT FROM canonical
), tiers AS (
    SELECT row_id AS hcp_id, canonical
    FROM label_cells
    WHERE table_name = 'hcp_master' AND column_name = 'hcp_tier'
), counts (table_name, n_checked, failures) AS (
    SELECT 'hcp_master', count(*), MAP {
        'repeated_id': count(*) - count(DISTINCT hcp_id),
        'null_name': count(*) - count(hcp_full_name),
        'country_drift': (SELECT count(*) FROM drift WHERE label = 'hcp_master.country'),
        'tier_drift': (SELECT count(*) FROM drift WHERE label = 'hcp_master.hcp_tier'),
        'unknown_territory': count(territory_id) - count(region)
    }
    FROM hcp_master LEFT JOIN territory_performance USING (territory_id)
    UNION ALL
    SELECT 'prescriptions', count(*), MAP {
        'null_hcp': count(*) FILTER (null_hcp),
        'unknown_hcp': count(*) FILTER (unknown_hcp),
        'product_drift': (SELECT count(*) FROM drift WHERE label = 'prescriptions.product'),
        'bad_quantity': count(*) FILTER (bad_quantity)
    }
    FROM checked_prescriptions
    UNION ALL
    SELECT 'territory_performance', count(*), MAP {
        'bad_penetration': count(*) FILTER (market_penetration NOT BETWEEN 0 AND 1)
    }
    FROM territory_performance
    UNION ALL
    SELECT 'hcp_targeting', count(*), MAP {
        'priority_drift': (SELECT count(*) FROM drift WHERE label = 'hcp_targeting.priority'),
        'tier_conflict': (
            SELECT count(DISTINCT hcp_id)
            FROM targeting JOIN tiers USING (hcp_id)
            WHERE canonical <> targeting_tier
        )
    }
    FROM hcp_targeting
    UNION ALL
    SELECT 'field_notes', count(*), MAP {
        'null_hcp': count(*) - count(n.hcp_id),
        'unknown_hcp': count(n.hcp_id) - count(p.hcp_id),
        'no_text': count(*) - (SELECT count(*) FROM usable_notes)
    }
    FROM field_notes n LEFT JOIN profiles p ON p.hcp_id = n.hcp_id
)
SELECT *, n_failed / nullif(n_checked, 0) AS fail_rate, n_failed * 100 <= n_checked AS passed
FROM (
    SELECT table_name, unnest(map_keys(failures)) AS rule, n_checked,
        unnest(map_values(failures)) AS n_failed
    FROM counts
)
