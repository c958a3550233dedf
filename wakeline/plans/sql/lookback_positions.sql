-- Latest published reading per vessel, time as epoch seconds.
WITH lb AS (
  SELECT ship_name, epoch_us(time_ts) / 1000000.0 AS time, lat, lon, sog, cog, epoch_us(time_ts) AS us
  FROM (SELECT *, row_number() OVER (PARTITION BY ship_name ORDER BY time_ts DESC) AS rn FROM curated_positions)
  WHERE rn = 1)
SELECT ship_name, time, lat, lon, sog, cog FROM lb
