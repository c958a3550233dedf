-- Raw rows failing a rejecting row-level rule, with every row-level code fired.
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
  FROM f)
SELECT ship_name, time AS raw_time, lat, lon, sog_n AS sog, cog_n AS cog, concat_ws(';',
      CASE WHEN c1 THEN 'ship_name_missing' END, CASE WHEN c2 THEN 'time_missing' END,
      CASE WHEN c3 THEN 'time_non_positive' END, CASE WHEN c4 THEN 'lat_missing' END,
      CASE WHEN c5 THEN 'lat_out_of_range' END, CASE WHEN c6 THEN 'lon_missing' END,
      CASE WHEN c7 THEN 'lon_out_of_range' END, CASE WHEN c8 THEN 'gps_zero_coordinates' END,
      CASE WHEN c9 THEN 'sog_missing' END, CASE WHEN c10 THEN 'sog_out_of_range' END,
      CASE WHEN c11 THEN 'cog_missing' END, CASE WHEN c12 THEN 'cog_out_of_range' END,
      CASE WHEN c15 THEN 'time_out_of_range' END) AS dq_reason FROM g WHERE rejected
