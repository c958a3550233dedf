-- Rejected readings logged more than once.
SELECT ship_name, raw_time, lat, lon, sog, cog, dq_reason, count(*) AS times_logged,
       min(elt_rejected_at) AS first_rejected_at, max(elt_rejected_at) AS last_rejected_at
FROM position_rejects GROUP BY ALL HAVING count(*) >= 2
