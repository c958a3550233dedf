-- Rows an incremental load of the increment feed inserts, with lookback continuity.
WITH d0 AS (
  SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ship_name, time
      ORDER BY lat IS NULL, lon IS NULL, sog IS NULL, cog IS NULL,
               lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST) AS rn
    FROM position_increments)
  WHERE rn = 1),
d1 AS (
  SELECT ship_name, time, lat, lon, sog, cog FROM d0 k
  WHERE NOT EXISTS (
    SELECT 1 FROM curated_positions c
    WHERE c.ship_name = regexp_replace(k.ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
      AND epoch_us(c.time_ts) = TRY_CAST(round_even(CASE WHEN isnan(k.time::DOUBLE) THEN NULL ELSE k.time::DOUBLE END * 1000000, 0) AS BIGINT)
      AND TRY_CAST(round_even(CASE WHEN isnan(k.time::DOUBLE) THEN NULL ELSE k.time::DOUBLE END * 1000000, 0) AS BIGINT) BETWEEN -62135596800000000 AND 253402300799999999)),
d_sf AS (SELECT *, regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS s_time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS s_lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS s_lon,
         CASE WHEN CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END BETWEEN 0 AND 100 THEN CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END END AS s_sog,
         CASE WHEN CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END BETWEEN 0 AND 360 THEN CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END END AS s_cog
  FROM d1),
d AS (
  SELECT ship_name, time, lat, lon, sog, cog FROM d_sf s
  WHERE NOT EXISTS (
    SELECT 1 FROM position_rejects r
    WHERE r.ship_name IS NOT DISTINCT FROM s.s_name AND r.raw_time IS NOT DISTINCT FROM s.s_time
      AND r.lat IS NOT DISTINCT FROM s.s_lat AND r.lon IS NOT DISTINCT FROM s.s_lon
      AND r.sog IS NOT DISTINCT FROM s.s_sog AND r.cog IS NOT DISTINCT FROM s.s_cog)),
n AS (
  SELECT ship_name AS raw_name, regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name,
         CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog
  FROM d),
l AS (
  SELECT *, lag(time) OVER w AS prev_time, lag(sog) OVER w AS prev_sog
  FROM n
  WINDOW w AS (PARTITION BY ship_name ORDER BY time NULLS LAST, raw_name NULLS LAST, lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST)),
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
  FROM f),
c AS (
  SELECT ship_name, time, lat, lon, sog, cog, TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) AS us FROM q WHERE NOT rejected),
r AS (
  SELECT ship_name, time, lat, lon, sog, cog, us FROM (
    SELECT *, row_number() OVER (PARTITION BY ship_name, us ORDER BY time, lat, lon, sog, cog) AS rk FROM c) WHERE rk = 1),
lb AS (
  SELECT ship_name, epoch_us(time_ts) / 1000000.0 AS time, lat, lon, sog, cog, epoch_us(time_ts) AS us
  FROM (SELECT *, row_number() OVER (PARTITION BY ship_name ORDER BY time_ts DESC) AS rn FROM curated_positions)
  WHERE rn = 1),
u AS (SELECT *, false AS is_lb FROM r UNION ALL SELECT *, true AS is_lb FROM lb),
e AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(sog) OVER w AS psog, lag(cog) OVER w AS pcog
  FROM u WINDOW w AS (PARTITION BY ship_name ORDER BY time)),
h AS (
  SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) AS a
  FROM e WHERE NOT is_lb)
SELECT ship_name, make_timestamp(us) AS time_ts, lat, lon, sog, cog, ((cog - pcog + 540) % 360) - 180 AS rot, sog - psog AS acceleration,
       2 * 3440.065 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_traveled,
       TIMESTAMP '2026-04-02 00:00:00' AS elt_published_at
FROM h
