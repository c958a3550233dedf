-- Summary statistics of the curated table; timestamps as microseconds without a std.
WITH v AS (
  SELECT 'lat' AS column_name, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'lon' AS column_name, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'sog' AS column_name, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'cog' AS column_name, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'rot' AS column_name, CASE WHEN isnan(rot::DOUBLE) THEN NULL ELSE rot::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'acceleration' AS column_name, CASE WHEN isnan(acceleration::DOUBLE) THEN NULL ELSE acceleration::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'distance_traveled' AS column_name, CASE WHEN isnan(distance_traveled::DOUBLE) THEN NULL ELSE distance_traveled::DOUBLE END AS v FROM curated_positions
  UNION ALL SELECT 'time_ts' AS column_name, epoch_us(time_ts)::DOUBLE AS v FROM curated_positions
  UNION ALL SELECT 'elt_published_at' AS column_name, epoch_us(elt_published_at)::DOUBLE AS v FROM curated_positions),
s AS (
  SELECT column_name, count(v) AS count, avg(v) AS mean,
         CASE WHEN column_name IN ('time_ts', 'elt_published_at') THEN NULL ELSE stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM v WHERE v IS NOT NULL GROUP BY column_name)
SELECT n.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM (VALUES ('lat'), ('lon'), ('sog'), ('cog'), ('rot'), ('acceleration'), ('distance_traveled'), ('time_ts'), ('elt_published_at')) n(column_name) LEFT JOIN s USING (column_name)
