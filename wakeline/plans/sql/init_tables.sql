-- Row counts of both tables after making sure they exist.
SELECT 'curated_positions' AS table_name, count(*) AS row_count FROM curated_positions
UNION ALL SELECT 'position_rejects', count(*) FROM position_rejects
