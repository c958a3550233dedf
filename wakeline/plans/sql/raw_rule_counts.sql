-- Rows of the raw feed firing each row-level code, before deduplication.
WITH n AS (SELECT * FROM positions),
l AS (SELECT ship_name AS raw_name, regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon,
             CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog, NULL::DOUBLE AS prev_time, NULL::DOUBLE AS prev_sog FROM n),
f AS (
  SELECT *,
    coalesce(ship_name IS NULL OR ship_name = '', false) AS c1, time IS NULL AS c2, coalesce(time <= 0, false) AS c3,
    lat IS NULL AS c4, coalesce(lat < -90 OR lat > 90, false) AS c5,
    lon IS NULL AS c6, coalesce(lon < -180 OR lon > 180, false) AS c7,
    coalesce(lat = 0 AND lon = 0, false) AS c8,
    sog IS NULL AS c9, coalesce(sog < 0 OR sog > 100, false) AS c10,
    cog IS NULL AS c11, coalesce(cog < 0 OR cog > 360, false) AS c12,
    coalesce(ship_name <> '' AND time IS NOT NULL AND prev_time IS NOT NULL AND time <= prev_time, false) AS c13,
    coalesce(ship_name <> '' AND prev_time IS NOT NULL AND sog IS NOT NULL AND prev_sog IS NOT NULL AND abs(sog - prev_sog) > 40, false) AS c14,
    coalesce(time > 0 AND (TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) IS NULL OR TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) > 253402300799999999), false) AS c15
  FROM l)
SELECT code, rows FROM (
  SELECT 'ship_name_missing' AS code, count(*) FILTER (WHERE c1) AS rows FROM f
  UNION ALL SELECT 'time_missing' AS code, count(*) FILTER (WHERE c2) AS rows FROM f
  UNION ALL SELECT 'time_non_positive' AS code, count(*) FILTER (WHERE c3) AS rows FROM f
  UNION ALL SELECT 'lat_missing' AS code, count(*) FILTER (WHERE c4) AS rows FROM f
  UNION ALL SELECT 'lat_out_of_range' AS code, count(*) FILTER (WHERE c5) AS rows FROM f
  UNION ALL SELECT 'lon_missing' AS code, count(*) FILTER (WHERE c6) AS rows FROM f
  UNION ALL SELECT 'lon_out_of_range' AS code, count(*) FILTER (WHERE c7) AS rows FROM f
  UNION ALL SELECT 'gps_zero_coordinates' AS code, count(*) FILTER (WHERE c8) AS rows FROM f
  UNION ALL SELECT 'sog_missing' AS code, count(*) FILTER (WHERE c9) AS rows FROM f
  UNION ALL SELECT 'sog_out_of_range' AS code, count(*) FILTER (WHERE c10) AS rows FROM f
  UNION ALL SELECT 'cog_missing' AS code, count(*) FILTER (WHERE c11) AS rows FROM f
  UNION ALL SELECT 'cog_out_of_range' AS code, count(*) FILTER (WHERE c12) AS rows FROM f
  UNION ALL SELECT 'time_out_of_range' AS code, count(*) FILTER (WHERE c15) AS rows FROM f)
