-- Rows, nulls, distinct values and extremes of every source column.
SELECT table_name, column_name, p.n_rows, p.n_rows - p.n_filled AS n_null, p.n_distinct,
    if(column_name = 'received_at', p.low[:19], p.low) AS min_value,
    if(column_name = 'received_at', p.high[:19], p.high) AS max_value
FROM (
    SELECT 'hcp_master' AS table_name, *
    FROM (
        SELECT {
            'n_rows': count(*), 'n_filled': count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::TEXT, 'high': max(COLUMNS(*))::TEXT
        }
        FROM hcp_master
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hcp_targeting' AS table_name, *
    FROM (
        SELECT {
            'n_rows': count(*), 'n_filled': count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::TEXT, 'high': max(COLUMNS(*))::TEXT
        }
        FROM hcp_targeting
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'territory_performance' AS table_name, *
    FROM (
        SELECT {
            'n_rows': count(*), 'n_filled': count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::TEXT, 'high': max(COLUMNS(*))::TEXT
        }
        FROM territory_performance
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prescriptions' AS table_name, *
    FROM (
        SELECT {
            'n_rows': count(*), 'n_filled': count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::TEXT, 'high': max(COLUMNS(*))::TEXT
        }
        FROM prescriptions
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'field_notes' AS table_name, *
    FROM (
        SELECT {
            'n_rows': count(*), 'n_filled': count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::TEXT, 'high': max(COLUMNS(*))::TEXT
        }
        FROM field_notes
    ) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
)
