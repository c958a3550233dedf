-- Box-plot figures per raw vessel name and measure.
WITH v AS (
  SELECT ship_name, 'lat' AS feature, CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END AS v FROM positions WHERE ship_name IS NOT NULL
  UNION ALL SELECT ship_name, 'lon' AS feature, CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END AS v FROM positions WHERE ship_name IS NOT NULL
  UNION ALL SELECT ship_name, 'sog' AS feature, CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END AS v FROM positions WHERE ship_name IS NOT NULL
  UNION ALL SELECT ship_name, 'cog' AS feature, CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END AS v FROM positions WHERE ship_name IS NOT NULL),
q AS (
  SELECT ship_name, feature, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v WHERE v IS NOT NULL GROUP BY ship_name, feature)
SELECT q.ship_name, q.feature, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
  max(CASE WHEN v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high,
  count(*) FILTER (WHERE NOT (v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM q JOIN v ON v.ship_name = q.ship_name AND v.feature = q.feature AND v.v IS NOT NULL
GROUP BY q.ship_name, q.feature, q.n, q.q1, q.median, q.q3
