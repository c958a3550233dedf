-- Rows firing each row-level code per clock hour of reading time.
WITH n AS (
  SELECT regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog
  FROM positions),
f AS (
  SELECT *,
    coalesce(ship_name IS NULL OR ship_name = '', false) AS c1, time IS NULL AS c2, coalesce(time <= 0, false) AS c3,
    lat IS NULL AS c4, coalesce(lat < -90 OR lat > 90, false) AS c5, lon IS NULL AS c6, coalesce(lon < -180 OR lon > 180, false) AS c7,
    coalesce(lat = 0 AND lon = 0, false) AS c8, sog IS NULL AS c9, coalesce(sog < 0 OR sog > 100, false) AS c10,
    cog IS NULL AS c11, coalesce(cog < 0 OR cog > 360, false) AS c12,
    coalesce(time > 0 AND (TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) IS NULL OR TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) > 253402300799999999), false) AS c15
  FROM n),
g AS (
  SELECT *, (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7 OR c8 OR c15) AS rejected,
    CASE WHEN sog BETWEEN 0 AND 100 THEN sog END AS sog_n, CASE WHEN cog BETWEEN 0 AND 360 THEN cog END AS cog_n
  FROM f),
h AS (SELECT *, CASE WHEN time > 0 AND TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) <= 253402300799999999 THEN date_trunc('hour', make_timestamp(TRY_CAST(round_even(time * 1000000, 0) AS BIGINT))) END AS hour_start FROM g)
SELECT hour_start, code, count(*) AS rows FROM (
  SELECT hour_start, 'ship_name_missing' AS code FROM h WHERE c1
  UNION ALL SELECT hour_start, 'time_missing' AS code FROM h WHERE c2
  UNION ALL SELECT hour_start, 'time_non_positive' AS code FROM h WHERE c3
  UNION ALL SELECT hour_start, 'lat_missing' AS code FROM h WHERE c4
  UNION ALL SELECT hour_start, 'lat_out_of_range' AS code FROM h WHERE c5
  UNION ALL SELECT hour_start, 'lon_missing' AS code FROM h WHERE c6
  UNION ALL SELECT hour_start, 'lon_out_of_range' AS code FROM h WHERE c7
  UNION ALL SELECT hour_start, 'gps_zero_coordinates' AS code FROM h WHERE c8
  UNION ALL SELECT hour_start, 'sog_missing' AS code FROM h WHERE c9
  UNION ALL SELECT hour_start, 'sog_out_of_range' AS code FROM h WHERE c10
  UNION ALL SELECT hour_start, 'cog_missing' AS code FROM h WHERE c11
  UNION ALL SELECT hour_start, 'cog_out_of_range' AS code FROM h WHERE c12
  UNION ALL SELECT hour_start, 'time_out_of_range' AS code FROM h WHERE c15)
GROUP BY hour_start, code
