-- Each vessel's last curated reading in every clock hour.
SELECT ship_name, hour_start, time_ts, lat, lon, sog, cog FROM (
  SELECT *, date_trunc('hour', time_ts) AS hour_start,
         row_number() OVER (PARTITION BY ship_name, date_trunc('hour', time_ts) ORDER BY time_ts DESC) AS rn
  FROM curated_positions) WHERE rn = 1
