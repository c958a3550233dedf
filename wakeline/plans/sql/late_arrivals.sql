-- Increment readings older than their vessel's latest published reading.
WITH i AS (
  SELECT regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog
  FROM position_increments),
lp AS (SELECT ship_name, max(time_ts) AS latest_published FROM curated_positions GROUP BY ship_name),
k AS (SELECT i.*, lp.latest_published, TRY_CAST(round_even(i.time * 1000000, 0) AS BIGINT) AS us FROM i JOIN lp USING (ship_name)
      WHERE i.time > 0 AND NOT isinf(i.time) AND TRY_CAST(round_even(i.time * 1000000, 0) AS BIGINT) <= 253402300799999999)
SELECT ship_name, time, lat, lon, sog, cog, latest_published FROM k
WHERE make_timestamp(us) < latest_published
  AND NOT EXISTS (SELECT 1 FROM curated_positions c WHERE c.ship_name = k.ship_name AND epoch_us(c.time_ts) = k.us)
