-- Stripped names (Unicode white space and U+001C..U+001F at either end), numbers as doubles, NaN as NULL.
SELECT regexp_replace(ship_name, '^[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{20}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ship_name,
       CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
       CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS lat,
       CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS lon,
       CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS sog,
       CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS cog
FROM positions
