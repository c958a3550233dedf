-- Quality rules over the deduplicated raw feed, with a plain whole-track window for predecessors.
WITH d AS (
  SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ship_name, time
      ORDER BY lat IS NULL, lon IS NULL, sog IS NULL, cog IS NULL,
               lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST) AS rn
    FROM positions)
  WHERE rn = 1),
n AS (
  SELECT ship_name AS raw_name,
         regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name,
         CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(sog) THEN NULL ELSE sog END AS sog,
         CASE WHEN isnan(cog) THEN NULL ELSE cog END AS cog
  FROM d),
l AS (
  SELECT *,
    lag(time) OVER w AS prev_time, lag(sog) OVER w AS prev_sog
  FROM n
  WINDOW w AS (PARTITION BY ship_name ORDER BY time NULLS LAST, raw_name NULLS LAST, lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST)),
f AS (
  SELECT *,
    coalesce(ship_name IS NULL OR ship_name = '', false) AS c1,
    time IS NULL AS c2,
    coalesce(time <= 0, false) AS c3,
    lat IS NULL AS c4,
    coalesce(lat < -90 OR lat > 90, false) AS c5,
    lon IS NULL AS c6,
    coalesce(lon < -180 OR lon > 180, false) AS c7,
    coalesce(lat = 0 AND lon = 0, false) AS c8,
    sog IS NULL AS c9,
    coalesce(sog < 0 OR sog > 100, false) AS c10,
    cog IS NULL AS c11,
    coalesce(cog < 0 OR cog > 360, false) AS c12,
    coalesce(ship_name <> '' AND time IS NOT NULL AND prev_time IS NOT NULL AND time <= prev_time, false) AS c13,
    coalesce(ship_name <> '' AND prev_time IS NOT NULL AND sog IS NOT NULL AND prev_sog IS NOT NULL AND abs(sog - prev_sog) > 40, false) AS c14,
    coalesce(time > 0 AND (TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) IS NULL
                           OR TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) > 253402300799999999), false) AS c15
  FROM l),
q AS (
  SELECT ship_name, time, lat, lon,
    CASE WHEN sog BETWEEN 0 AND 100 THEN sog END AS sog,
    CASE WHEN cog BETWEEN 0 AND 360 THEN cog END AS cog,
    (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7 OR c8 OR c13 OR c14 OR c15) AS rejected,
    concat_ws(';',
      CASE WHEN c1 THEN 'ship_name_missing' END, CASE WHEN c2 THEN 'time_missing' END,
      CASE WHEN c3 THEN 'time_non_positive' END, CASE WHEN c4 THEN 'lat_missing' END,
      CASE WHEN c5 THEN 'lat_out_of_range' END, CASE WHEN c6 THEN 'lon_missing' END,
      CASE WHEN c7 THEN 'lon_out_of_range' END, CASE WHEN c8 THEN 'gps_zero_coordinates' END,
      CASE WHEN c9 THEN 'sog_missing' END, CASE WHEN c10 THEN 'sog_out_of_range' END,
      CASE WHEN c11 THEN 'cog_missing' END, CASE WHEN c12 THEN 'cog_out_of_range' END,
      CASE WHEN c13 THEN 'time_not_increasing' END, CASE WHEN c14 THEN 'sog_extreme_diff' END,
      CASE WHEN c15 THEN 'time_out_of_range' END) AS reasons
  FROM f)
SELECT ship_name, time, lat, lon, sog, cog, CASE WHEN rejected THEN reasons END AS dq_reason, rejected FROM q
