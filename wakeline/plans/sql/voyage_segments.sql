-- Segments of each curated track cut at gaps over one hour.
WITH g AS (
  SELECT *, CASE WHEN lag(time_ts) OVER w IS NULL OR epoch_us(time_ts) - epoch_us(lag(time_ts) OVER w) > 3600000000 THEN 1 ELSE 0 END AS cut
  FROM curated_positions WINDOW w AS (PARTITION BY ship_name ORDER BY time_ts)),
s AS (SELECT *, sum(cut) OVER (PARTITION BY ship_name ORDER BY time_ts) AS seg FROM g)
SELECT ship_name, min(time_ts) AS segment_start, max(time_ts) AS segment_end, count(*) AS readings,
  coalesce(sum(CASE WHEN cut = 0 THEN distance_traveled END), 0) AS distance_nm
FROM s GROUP BY ship_name, seg
