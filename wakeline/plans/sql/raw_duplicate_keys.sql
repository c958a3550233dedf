-- Raw (name, time) keys sent more than once and their distinct copies.
SELECT ship_name, time, sum(c) AS rows, count(*) AS distinct_rows FROM (
  SELECT ship_name, time, lat, lon, sog, cog, count(*) AS c FROM positions
  WHERE ship_name IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
GROUP BY ship_name, time HAVING sum(c) >= 2
