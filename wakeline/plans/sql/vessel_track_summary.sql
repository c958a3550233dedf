-- Per vessel summary of the curated tracks.
SELECT ship_name, count(*) AS readings, min(time_ts) AS first_time, max(time_ts) AS last_time,
  coalesce(sum(distance_traveled), 0) AS total_distance_nm, avg(sog) AS mean_sog, max(sog) AS max_sog
FROM curated_positions GROUP BY ship_name
