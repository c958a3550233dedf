-- Count, mean, sample std, min, interpolated quartiles and max per raw numeric column.
WITH v AS (
  SELECT 'time' AS column_name, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS v FROM positions
  UNION ALL SELECT 'lat' AS column_name, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS v FROM positions
  UNION ALL SELECT 'lon' AS column_name, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS v FROM positions
  UNION ALL SELECT 'sog' AS column_name, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS v FROM positions
  UNION ALL SELECT 'cog' AS column_name, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS v FROM positions),
s AS (
  SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM v WHERE v IS NOT NULL GROUP BY column_name)
SELECT n.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM (VALUES ('time'), ('lat'), ('lon'), ('sog'), ('cog')) n(column_name) LEFT JOIN s USING (column_name)
