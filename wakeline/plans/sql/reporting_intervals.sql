-- Per vessel: intervals between consecutive curated readings, median, 90th percentile and longest.
WITH g AS (
  SELECT ship_name, (epoch_us(time_ts) - epoch_us(lag(time_ts) OVER (PARTITION BY ship_name ORDER BY time_ts))) / 1000000.0 AS gap
  FROM curated_positions)
SELECT ship_name, count(gap) AS intervals, quantile_cont(gap, 0.5) AS median_seconds, quantile_cont(gap, 0.9) AS p90_seconds, max(gap) AS max_seconds
FROM g WHERE gap IS NOT NULL GROUP BY ship_name
