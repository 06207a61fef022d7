-- Unpivoting drops the null cells, which leaves NaN to be discounted.
WITH cells (source_name, column_name, cell) AS (
    SELECT 'avg_temperature', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM avg_temperature) ON COLUMNS(*))
    UNION ALL
    SELECT 'max_temperature', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM max_temperature) ON COLUMNS(*))
    UNION ALL
    SELECT 'min_temperature', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM min_temperature) ON COLUMNS(*))
    UNION ALL
    SELECT 'precipitation', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM precipitation) ON COLUMNS(*))
    UNION ALL
    SELECT 'risk_counties', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM risk_counties) ON COLUMNS(*))
    UNION ALL
    SELECT 'home_values', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM home_values) ON COLUMNS(*))
    UNION ALL
    SELECT 'hazard_info', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM hazard_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'risk_dictionary', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM risk_dictionary) ON COLUMNS(*))
),
sizes (source_name, n_rows) AS (
    SELECT 'avg_temperature', count(*) FROM avg_temperature UNION ALL
    SELECT 'max_temperature', count(*) FROM max_temperature UNION ALL
    SELECT 'min_temperature', count(*) FROM min_temperature UNION ALL
    SELECT 'precipitation', count(*) FROM precipitation UNION ALL
    SELECT 'risk_counties', count(*) FROM risk_counties UNION ALL
    SELECT 'home_values', count(*) FROM home_values UNION ALL
    SELECT 'hazard_info', count(*) FROM hazard_info UNION ALL
    SELECT 'risk_dictionary', count(*) FROM risk_dictionary
),
filled AS (
    SELECT source_name, column_name,
           count(*) AS n_cells, count(*) FILTER (cell IN ('nan', '-nan')) AS n_nan
    FROM cells GROUP BY ALL
),
declared AS (
    SELECT table_name AS source_name, column_name, ordinal_position::INT AS position, data_type
    FROM information_schema.columns
)
SELECT source_name, column_name, position, n_rows,
       n_rows - coalesce(n_cells - IF(data_type = 'DOUBLE', n_nan, 0), 0) AS n_missing,
       n_missing = n_rows AS all_missing
FROM declared
JOIN sizes USING (source_name)
LEFT JOIN filled USING (source_name, column_name)
