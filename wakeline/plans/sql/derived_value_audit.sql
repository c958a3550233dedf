-- Curated rows whose stored motion values differ from a recomputation.
WITH e AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(sog) OVER w AS psog, lag(cog) OVER w AS pcog
  FROM curated_positions WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)),
h AS (SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) AS a FROM e),
m AS (SELECT ship_name, time_ts, rot, acceleration, distance_traveled,
  ((cog - pcog + 540) % 360) - 180 AS rot_re, sog - psog AS acc_re, 2 * 3440.065 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS dist_re FROM h),
o AS (SELECT ship_name, time_ts,
  coalesce((rot IS NULL AND rot_re IS NULL) OR abs(rot - rot_re) <= 1e-6, false) AS rot_ok,
  coalesce((acceleration IS NULL AND acc_re IS NULL) OR abs(acceleration - acc_re) <= 1e-6, false) AS acceleration_ok,
  coalesce((distance_traveled IS NULL AND dist_re IS NULL) OR abs(distance_traveled - dist_re) <= 1e-6, false) AS distance_ok
  FROM m)
SELECT * FROM o WHERE NOT (rot_ok AND acceleration_ok AND distance_ok)
