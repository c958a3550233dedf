-- Per raw row, whether each measure lies outside its vessel's interquartile fences.
WITH q AS (SELECT ship_name, quantile_cont(CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END, 0.25) AS lat_q1, quantile_cont(CASE WHEN isnan(lat::DOUBLE) THEN NULL ELSE lat::DOUBLE END, 0.75) AS lat_q3, quantile_cont(CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END, 0.25) AS lon_q1, quantile_cont(CASE WHEN isnan(lon::DOUBLE) THEN NULL ELSE lon::DOUBLE END, 0.75) AS lon_q3, quantile_cont(CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END, 0.25) AS sog_q1, quantile_cont(CASE WHEN isnan(sog::DOUBLE) THEN NULL ELSE sog::DOUBLE END, 0.75) AS sog_q3, quantile_cont(CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END, 0.25) AS cog_q1, quantile_cont(CASE WHEN isnan(cog::DOUBLE) THEN NULL ELSE cog::DOUBLE END, 0.75) AS cog_q3 FROM positions WHERE ship_name IS NOT NULL GROUP BY ship_name)
SELECT p.ship_name, p.time, p.lat::DOUBLE AS lat, p.lon::DOUBLE AS lon, p.sog::DOUBLE AS sog, p.cog::DOUBLE AS cog,
  coalesce(CASE WHEN isnan(p.lat::DOUBLE) THEN NULL ELSE p.lat::DOUBLE END < q.lat_q1 - 1.5 * (q.lat_q3 - q.lat_q1) OR CASE WHEN isnan(p.lat::DOUBLE) THEN NULL ELSE p.lat::DOUBLE END > q.lat_q3 + 1.5 * (q.lat_q3 - q.lat_q1), false) AS lat_odd, coalesce(CASE WHEN isnan(p.lon::DOUBLE) THEN NULL ELSE p.lon::DOUBLE END < q.lon_q1 - 1.5 * (q.lon_q3 - q.lon_q1) OR CASE WHEN isnan(p.lon::DOUBLE) THEN NULL ELSE p.lon::DOUBLE END > q.lon_q3 + 1.5 * (q.lon_q3 - q.lon_q1), false) AS lon_odd, coalesce(CASE WHEN isnan(p.sog::DOUBLE) THEN NULL ELSE p.sog::DOUBLE END < q.sog_q1 - 1.5 * (q.sog_q3 - q.sog_q1) OR CASE WHEN isnan(p.sog::DOUBLE) THEN NULL ELSE p.sog::DOUBLE END > q.sog_q3 + 1.5 * (q.sog_q3 - q.sog_q1), false) AS sog_odd, coalesce(CASE WHEN isnan(p.cog::DOUBLE) THEN NULL ELSE p.cog::DOUBLE END < q.cog_q1 - 1.5 * (q.cog_q3 - q.cog_q1) OR CASE WHEN isnan(p.cog::DOUBLE) THEN NULL ELSE p.cog::DOUBLE END > q.cog_q3 + 1.5 * (q.cog_q3 - q.cog_q1), false) AS cog_odd
FROM positions p JOIN q ON p.ship_name = q.ship_name
