-- Readings and vessels per day and one-degree cell.
SELECT time_ts::DATE AS day, floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, count(*) AS readings, count(DISTINCT ship_name) AS vessels
FROM curated_positions WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
