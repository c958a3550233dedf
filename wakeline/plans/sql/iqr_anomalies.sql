-- Raw rows whose absolute step or time gap is an interquartile outlier for the vessel.
WITH dd AS (
WITH p AS (SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog FROM positions),
l AS (
  SELECT *, lag(time) OVER w AS pt, lag(lat) OVER w AS pla, lag(lon) OVER w AS plo, lag(sog) OVER w AS ps, lag(cog) OVER w AS pc
  FROM p WINDOW w AS (PARTITION BY ship_name ORDER BY time NULLS LAST, lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST))
SELECT ship_name, time, lat, lon, sog, cog,
  CASE WHEN ship_name IS NOT NULL THEN CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END - CASE WHEN isnan(pla::DOUBLE) THEN NULL ELSE pla::DOUBLE END END AS lat_diff,
  CASE WHEN ship_name IS NOT NULL THEN CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END - CASE WHEN isnan(plo::DOUBLE) THEN NULL ELSE plo::DOUBLE END END AS lon_diff,
  CASE WHEN ship_name IS NOT NULL THEN CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END - CASE WHEN isnan(ps::DOUBLE) THEN NULL ELSE ps::DOUBLE END END AS sog_diff,
  CASE WHEN ship_name IS NOT NULL THEN CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END - CASE WHEN isnan(pc::DOUBLE) THEN NULL ELSE pc::DOUBLE END END AS cog_diff,
  CASE WHEN ship_name IS NOT NULL THEN CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END - CASE WHEN isnan(pt::DOUBLE) THEN NULL ELSE pt::DOUBLE END END AS time_diff_sec
FROM l),
a AS (SELECT *, abs(lat_diff) AS lat_diff_abs, abs(lon_diff) AS lon_diff_abs, abs(sog_diff) AS sog_diff_abs, abs(cog_diff) AS cog_diff_abs
      FROM dd WHERE ship_name IS NOT NULL),
q AS (SELECT ship_name, quantile_cont(lat_diff_abs, 0.25) AS lat_diff_abs_q1, quantile_cont(lat_diff_abs, 0.75) AS lat_diff_abs_q3, quantile_cont(lon_diff_abs, 0.25) AS lon_diff_abs_q1, quantile_cont(lon_diff_abs, 0.75) AS lon_diff_abs_q3, quantile_cont(sog_diff_abs, 0.25) AS sog_diff_abs_q1, quantile_cont(sog_diff_abs, 0.75) AS sog_diff_abs_q3, quantile_cont(cog_diff_abs, 0.25) AS cog_diff_abs_q1, quantile_cont(cog_diff_abs, 0.75) AS cog_diff_abs_q3, quantile_cont(time_diff_sec, 0.25) AS time_diff_sec_q1, quantile_cont(time_diff_sec, 0.75) AS time_diff_sec_q3 FROM a GROUP BY ship_name),
f AS (SELECT a.ship_name, a.time, a.lat, a.lon, a.sog, a.cog, a.lat_diff, a.lon_diff, a.sog_diff, a.cog_diff, a.time_diff_sec, coalesce(a.lat_diff_abs < q.lat_diff_abs_q1 - 1.5 * (q.lat_diff_abs_q3 - q.lat_diff_abs_q1) OR a.lat_diff_abs > q.lat_diff_abs_q3 + 1.5 * (q.lat_diff_abs_q3 - q.lat_diff_abs_q1), false) AS lat_diff_abs_odd, coalesce(a.lon_diff_abs < q.lon_diff_abs_q1 - 1.5 * (q.lon_diff_abs_q3 - q.lon_diff_abs_q1) OR a.lon_diff_abs > q.lon_diff_abs_q3 + 1.5 * (q.lon_diff_abs_q3 - q.lon_diff_abs_q1), false) AS lon_diff_abs_odd, coalesce(a.sog_diff_abs < q.sog_diff_abs_q1 - 1.5 * (q.sog_diff_abs_q3 - q.sog_diff_abs_q1) OR a.sog_diff_abs > q.sog_diff_abs_q3 + 1.5 * (q.sog_diff_abs_q3 - q.sog_diff_abs_q1), false) AS sog_diff_abs_odd, coalesce(a.cog_diff_abs < q.cog_diff_abs_q1 - 1.5 * (q.cog_diff_abs_q3 - q.cog_diff_abs_q1) OR a.cog_diff_abs > q.cog_diff_abs_q3 + 1.5 * (q.cog_diff_abs_q3 - q.cog_diff_abs_q1), false) AS cog_diff_abs_odd, coalesce(a.time_diff_sec < q.time_diff_sec_q1 - 1.5 * (q.time_diff_sec_q3 - q.time_diff_sec_q1) OR a.time_diff_sec > q.time_diff_sec_q3 + 1.5 * (q.time_diff_sec_q3 - q.time_diff_sec_q1), false) AS time_diff_sec_odd
      FROM a JOIN q ON a.ship_name = q.ship_name)
SELECT * FROM f WHERE lat_diff_abs_odd OR lon_diff_abs_odd OR sog_diff_abs_odd OR cog_diff_abs_odd OR time_diff_sec_odd
