-- Deduplicated raw rows, then those whose stripped microsecond key is not yet curated.
WITH d AS (
  SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ship_name, time
      ORDER BY lat IS NULL, lon IS NULL, sog IS NULL, cog IS NULL,
               lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST) AS rn
    FROM positions)
  WHERE rn = 1),
k AS (
  SELECT *, regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k_name,
         TRY_CAST(round_even(CASE WHEN isnan(time) THEN NULL ELSE time END * 1000000, 0) AS BIGINT) AS k_us
  FROM d)
SELECT ship_name, time, lat, lon, sog, cog FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM curated_positions c
  WHERE c.ship_name = k.k_name AND epoch_us(c.time_ts) = k.k_us
    AND k.k_us BETWEEN -62135596800000000 AND 253402300799999999)
