-- Distinct curated keys that occur more than once.
SELECT count(*) AS duplicate_keys FROM (SELECT ship_name, time_ts FROM curated_positions GROUP BY ALL HAVING count(*) > 1)
