-- Runs of at least thirty minutes of speeds under half a knot.
WITH g AS (
  SELECT *, coalesce(sog < 0.5, false) AS slow FROM curated_positions),
h AS (SELECT *, CASE WHEN slow AND NOT coalesce(lag(slow) OVER w, false) THEN 1 ELSE 0 END AS start
      FROM g WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)),
r AS (SELECT *, sum(start) OVER (PARTITION BY ship_name ORDER BY time_ts) AS run FROM h)
SELECT ship_name, min(time_ts) AS start_time, max(time_ts) AS end_time, count(*) AS readings, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM r WHERE slow GROUP BY ship_name, run
HAVING epoch_us(max(time_ts)) - epoch_us(min(time_ts)) >= 1800000000
