-- The ten raw rows with the greatest time.
SELECT ship_name, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog::DOUBLE AS cog FROM positions
ORDER BY time DESC NULLS LAST, ship_name NULLS LAST, lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, cog NULLS LAST LIMIT 10
