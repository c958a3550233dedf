-- One-row health check of the curated table.
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT ship_name, time_ts FROM curated_positions GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
  count(*) FILTER (WHERE ship_name IS NULL OR time_ts IS NULL OR elt_published_at IS NULL) AS missing_required,
  count(*) FILTER (WHERE lat IS NULL OR lat < -90 OR lat > 90 OR lon IS NULL OR lon < -180 OR lon > 180 OR (lat = 0 AND lon = 0)) AS bad_position,
  count(*) FILTER (WHERE sog < 0 OR sog > 100 OR cog < 0 OR cog > 360) AS bad_measure,
  count(*) FILTER (WHERE rot < -180 OR rot >= 180) AS bad_rot
FROM curated_positions
