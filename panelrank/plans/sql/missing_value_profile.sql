WITH typed_cells AS (
    SELECT 'price_bars' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM price_bars)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feature_rows', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM feature_rows)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, replace(lower(split_part(cell[1], ' ', 1)), 'varchar', 'string') AS data_type,
       count(*) FILTER (cell[2] IS NULL) AS null_count,
       count(*) FILTER (cell[1] = 'DOUBLE' AND cell[2] LIKE '%nan') AS nan_count,
       count(*) FILTER (cell[1] = 'DOUBLE' AND cell[2] LIKE '%inf') AS infinite_count,
       count(*) - null_count - nan_count - infinite_count AS present_count
FROM typed_cells
GROUP BY table_name, column_name, data_type
