-- Increment readings resending a logged reject with corrected values.
WITH i AS (
  SELECT regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog
  FROM position_increments),
ok AS (
  SELECT ship_name, time, lat, lon, CASE WHEN sog BETWEEN 0 AND 100 THEN sog END AS sog, CASE WHEN cog BETWEEN 0 AND 360 THEN cog END AS cog
  FROM i
  WHERE NOT (coalesce(ship_name IS NULL OR ship_name = '', false) OR time IS NULL OR coalesce(time <= 0, false) OR lat IS NULL
    OR coalesce(lat < -90 OR lat > 90, false) OR lon IS NULL OR coalesce(lon < -180 OR lon > 180, false) OR coalesce(lat = 0 AND lon = 0, false)
    OR coalesce(time > 0 AND (TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) IS NULL OR TRY_CAST(round_even(time * 1000000, 0) AS BIGINT) > 253402300799999999), false)))
SELECT * FROM ok
WHERE EXISTS (SELECT 1 FROM position_rejects r WHERE r.ship_name = ok.ship_name AND r.raw_time = ok.time)
  AND NOT EXISTS (SELECT 1 FROM position_rejects r
    WHERE r.ship_name IS NOT DISTINCT FROM ok.ship_name AND r.raw_time IS NOT DISTINCT FROM ok.time AND r.lat IS NOT DISTINCT FROM ok.lat
      AND r.lon IS NOT DISTINCT FROM ok.lon AND r.sog IS NOT DISTINCT FROM ok.sog AND r.cog IS NOT DISTINCT FROM ok.cog)
