-- The ten newest curated readings.
SELECT * FROM curated_positions ORDER BY time_ts DESC, ship_name ASC LIMIT 10
