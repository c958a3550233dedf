-- NULL counts of the curated table's required columns.
SELECT 'ship_name' AS column_name, count(*) FILTER (WHERE ship_name IS NULL) AS null_count FROM curated_positions
UNION ALL SELECT 'time_ts', count(*) FILTER (WHERE time_ts IS NULL) FROM curated_positions
UNION ALL SELECT 'elt_published_at', count(*) FILTER (WHERE elt_published_at IS NULL) FROM curated_positions
