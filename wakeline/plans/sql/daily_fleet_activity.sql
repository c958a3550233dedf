-- Active vessels, readings and distance per day.
SELECT time_ts::DATE AS day, count(DISTINCT ship_name) AS vessels, count(*) AS readings, coalesce(sum(distance_traveled), 0) AS distance_nm
FROM curated_positions GROUP BY 1
