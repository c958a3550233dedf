-- Signed steps between consecutive raw readings of each raw vessel name.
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
FROM l
