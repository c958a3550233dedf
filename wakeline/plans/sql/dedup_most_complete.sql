-- One row per raw (ship_name, time): lat present, then lon, sog, cog present; then smallest values.
SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ship_name, time
    ORDER BY lat IS NULL, lon IS NULL, sog IS NULL, cog IS NULL,
             lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST) AS rn
  FROM positions)
WHERE rn = 1
