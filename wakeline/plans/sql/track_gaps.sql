-- Gaps over one hour between consecutive curated readings.
SELECT ship_name, gap_start, gap_end, gap_seconds, gap_nm FROM (
  SELECT ship_name, lag(time_ts) OVER w AS gap_start, time_ts AS gap_end,
    (epoch_us(time_ts) - epoch_us(lag(time_ts) OVER w)) / 1000000.0 AS gap_seconds, distance_traveled AS gap_nm
  FROM curated_positions WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts))
WHERE gap_seconds > 3600
