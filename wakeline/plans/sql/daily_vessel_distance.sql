-- Readings and distance per vessel and day.
SELECT ship_name, time_ts::DATE AS day, count(*) AS readings, coalesce(sum(distance_traveled), 0) AS distance_nm
FROM curated_positions GROUP BY ALL
