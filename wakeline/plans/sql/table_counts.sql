-- Row counts of the curated table and the reject log.
SELECT (SELECT count(*) FROM curated_positions) AS curated_rows, (SELECT count(*) FROM position_rejects) AS reject_rows
